"""Tests for rendering and encoding images from shape outlines without materializing a raster."""

import tracemalloc
import zlib

import numpy as np
import pytest

from thawline.sinks import images
from thawline.sinks.deflate import deflate_changes


@pytest.mark.parametrize(
    "width, n_boxes", [(3600, 0), (3600, 40), (261, 3), (300, 3000), (7, 30)]
)
def test_deflate_changes_round_trips_through_zlib(width, n_boxes):
    rng = np.random.default_rng(n_boxes)
    raster = np.zeros((60, width), dtype=np.uint8)
    for _ in range(n_boxes):
        top, bottom = sorted(rng.integers(1, 60, 2))
        left = rng.integers(width)
        raster[
            top:bottom, left : left + rng.choice([1, 2, 3, 4, 5, 6, 260, 261, 262, 900])
        ] = rng.integers(256)
    columns, rows = (raster != np.roll(raster, 1, axis=0)).T.nonzero()
    assert (
        zlib.decompress(
            deflate_changes(columns, rows, raster[rows, columns], width, 60)
        )
        == raster.tobytes()
    )


def test_renders_line_over_band_using_less_memory_than_full_raster():
    figure = {
        "title": "A title that runs off the page " * 5,
        "y_label": "Flow",
        "n_slots": 2,
        "x_ticks": [],
        "y_ticks": [{"at": 0.5, "label": "5"}],
        "layers": [
            {"element": "P5-P95", "lower": 0, "upper": 2},
            {"element": "Mean", "lower": 1, "upper": 1},
        ],
    }
    tracemalloc.start()
    image = images.render_figure(
        figure, np.arange(2), np.array([[0.25, 0.5, 0.75]] * 2)
    )
    images.encode_tiff(image)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < images.WIDTH * images.HEIGHT // 2

    sample_mask = (image.columns == 2000) & (image.rows > 500) & (image.rows < 3000)
    colours = [list(images.COLOURS)[value & 15] for value in image.values[sample_mask]]
    assert dict(zip(image.rows[sample_mask], colours)) == {
        1100: "P5-P95",
        1795: "Mean",
        1805: "P5-P95",
        2500: "Paper",
    }
