"""Render a figure as a TIFF image using only NumPy. ``operators.figures`` computes the layout.

The full raster is never allocated. A shape is an array of edges marking where it starts and ends in each byte column,
with two pixels per byte. Each edge is packed into 32 bits: 12 for the byte column, 12 for the row, 5 for the layer
index, 2 for the pixel mask, and 1 flag that is set where the shape ends.
"""

import struct
from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from thawline.sinks.deflate import deflate_changes

DPI = 600
WIDTH, HEIGHT = 12 * DPI, 6 * DPI
_LEFT = 800
_RIGHT = WIDTH - 300
_TOP = 400
_BOTTOM = HEIGHT - 400
_STROKE, _DASH, _DOT = 5, 45, 10
# Change in the number of shapes covering the left and right pixel, indexed by an edge's three low bits.
_COVER_STEPS = ([0, 0, 0, 0, 1, -1, 1, -1], [0, 0, 1, -1, 0, 0, 1, -1])

# RGB colour of each plot element. Bands run from deep blue for low water to deep red for floods.
COLOURS = {
    "Paper": (255, 255, 255),
    "Ink": (0, 0, 0),
    "Grid": (205, 205, 205),
    "Min": (0, 0, 255),
    "Max": (255, 0, 0),
    "Mean": (0, 0, 0),
    "Median": (0, 0, 0),
    "Min-P5": (128, 128, 197),
    "P5-P25": (128, 223, 255),
    "P25-Median": (214, 236, 243),
    "Median-P75": (248, 192, 192),
    "P75-P95": (230, 174, 174),
    "P95-Max": (197, 128, 128),
    "P5-P95": (204, 204, 255),
}
_COLOUR_INDEX = {name: index for index, name in enumerate(COLOURS)}

# 5x7 bitmap font: one byte per row, top row first.
_GLYPHS = {
    "0": "0e11131519110e",
    "1": "040c040404040e",
    "2": "0e11010204081f",
    "3": "1e01010e01011e",
    "4": "02060a121f0202",
    "5": "1f101e0101110e",
    "6": "0608101e11110e",
    "7": "1f010204080808",
    "8": "0e11110e11110e",
    "9": "0e11110f01020c",
    "A": "0e11111f111111",
    "B": "1e11111e11111e",
    "C": "0e11101010110e",
    "D": "1e11111111111e",
    "E": "1f10101e10101f",
    "F": "1f10101e101010",
    "G": "0e11101711110f",
    "H": "1111111f111111",
    "I": "0e04040404040e",
    "J": "0702020202120c",
    "K": "11121418141211",
    "L": "1010101010101f",
    "M": "111b1515111111",
    "N": "11111915131111",
    "O": "0e11111111110e",
    "P": "1e11111e101010",
    "Q": "0e11111115120d",
    "R": "1e11111e141211",
    "S": "0f10100e01011e",
    "T": "1f040404040404",
    "U": "1111111111110e",
    "V": "11111111110a04",
    "W": "1111111515150a",
    "X": "11110a040a1111",
    "Y": "11110a04040404",
    "Z": "1f01020408101f",
    "-": "0000000e000000",
    ".": "00000000000c0c",
    "/": "01010204081010",
    "(": "02040808080402",
    ")": "08040202020408",
    " ": "00000000000000",
    "?": "0e110102040004",
}


class ImageDeltas(NamedTuple):
    """The image bytes that differ from the row above, sorted by column and then by row."""

    columns: np.ndarray
    rows: np.ndarray
    values: np.ndarray


def _edges(
    byte_columns: np.ndarray,
    masks: np.ndarray,
    starts: np.ndarray | int,
    stops: np.ndarray | int,
) -> np.ndarray:
    column_bits = byte_columns << 20 | masks << 1
    return np.append(column_bits | starts << 8, column_bits | stops << 8 | 1).astype(
        np.uint32
    )


def _spans(columns: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    starts = np.maximum(starts, 1)
    stops = np.minimum(stops, HEIGHT - 1)
    is_visible = (columns < WIDTH) & (starts < stops)
    return _edges(
        columns[is_visible] >> 1,
        2 - (columns[is_visible] & 1),
        starts[is_visible],
        stops[is_visible],
    )


@lru_cache(256)
def _box(top: int, bottom: int, left: int, right: int) -> np.ndarray:
    byte_columns = np.arange(left // 2, (right + 1) // 2)
    return _edges(
        byte_columns,
        2 * (2 * byte_columns >= left) + (2 * byte_columns + 1 < right),
        top,
        bottom,
    )


@lru_cache(1024)
def _text(
    text: str, x: float, y: float, anchor: float = 0.5, upright: bool = False
) -> np.ndarray:
    """Return the edges of text centred on row ``y``; ``anchor`` is the fraction of its width left of column ``x``."""
    rows = np.array(
        [list(bytes.fromhex(_GLYPHS.get(char, _GLYPHS["?"]))) for char in text.upper()],
        dtype=np.uint8,
    )
    bitmap = np.unpackbits(rows.T[..., None], axis=2)[..., 2:].reshape(7, -1)
    edge_x, edge_y = np.diff(
        (np.rot90(bitmap) if upright else bitmap).T, prepend=0, append=0
    ).nonzero()
    top = int(y - edge_y.max() * _DOT / 2)
    left = max(0, int(x - (edge_x.max() + 1) * _DOT * anchor))
    columns = (left + edge_x[::2, None] * _DOT + np.arange(_DOT)).ravel()
    return _spans(
        columns,
        np.repeat(top + edge_y[::2] * _DOT, _DOT),
        np.repeat(top + edge_y[1::2] * _DOT, _DOT),
    )


def _heights_to_pixel_rows(heights: np.ndarray) -> np.ndarray:
    """Interpolate evenly spaced heights in [0, 1] to a pixel row per plot column, with NaN next to missing values.

    Every point is at least one stroke wide, so that isolated points stay visible.
    """
    positions, step = np.linspace(0, len(heights) - 1, _RIGHT - _LEFT, retstep=True)
    interpolated = np.interp(positions, np.arange(len(heights)), heights)
    nearest = np.rint(positions).astype(int)
    use_nearest = np.isnan(interpolated) & (
        np.abs(positions - nearest) <= 2 * _STROKE * step
    )
    return _BOTTOM - np.where(use_nearest, heights[nearest], interpolated) * (
        _BOTTOM - _TOP
    )


def _rasterise_curve(
    element: str, top: np.ndarray, bottom: np.ndarray, is_line: bool
) -> np.ndarray:
    if is_line:
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(top, _STROKE, "edge"), len(top)
        )
        top = np.fmin.reduce(windows) - _STROKE
        bottom = np.fmax.reduce(windows) + _STROKE
    columns = np.flatnonzero(top < bottom)
    if element == "Median":
        columns = columns[columns // _DASH % 2 == 0]
    return _spans(
        columns + _LEFT, top[columns].astype(int), bottom[columns].astype(int)
    )


def _composite_layers(
    layers: Sequence[tuple[str, Sequence[np.ndarray]]],
) -> ImageDeltas:
    """Composite ``(colour, shapes)`` layers, with later layers on top.

    A cumulative sum down the columns counts each layer's covering shapes in a separate bit field, so the highest set
    bit identifies the visible colour.
    """
    edges = np.concatenate(
        [
            shape | index << 3
            for index, (_, shapes) in enumerate(layers)
            for shape in shapes
        ]
    )
    edges.sort()
    n_bits = np.array([len(shapes).bit_length() for _, shapes in layers])
    layer_weights = 1 << (np.cumsum(n_bits) - n_bits)
    colours = np.repeat(
        [_COLOUR_INDEX["Paper"], *(_COLOUR_INDEX[colour] for colour, _ in layers)],
        [1, *n_bits],
    ).astype(np.uint8)
    positions = edges >> 8
    edge_types = (edges & 255).astype(np.intp)
    last_edge_idx = np.flatnonzero(np.append(positions[1:] != positions[:-1], True))
    coverages = (
        np.outer(layer_weights, steps).take(edge_types).cumsum().take(last_edge_idx)
        for steps in _COVER_STEPS
    )
    left, right = (colours.take(np.frexp(coverage)[1]) for coverage in coverages)
    values = left << 4 | right
    changed_idx = np.flatnonzero(values != np.roll(values, 1))
    positions = positions[last_edge_idx[changed_idx]].astype(np.int64)
    return ImageDeltas(positions >> 12, positions & 4095, values[changed_idx])


def render_figure(
    figure: Mapping, slots: np.ndarray, heights: np.ndarray
) -> ImageDeltas:
    """Render a figure as image deltas. ``slots`` holds the x-axis indices, with one row of ``heights`` for each."""
    y_ticks = [
        (int(_BOTTOM - tick["at"] * (_BOTTOM - _TOP)), tick["label"])
        for tick in figure["y_ticks"]
    ]
    x_ticks = [
        (int(_LEFT + tick["at"] * (_RIGHT - _LEFT)), tick["label"])
        for tick in figure["x_ticks"]
    ]
    image_layers = [
        ("Grid", [_box(row - 2, row + 2, _LEFT, _RIGHT) for row, _ in y_ticks]),
        ("Ink", [_text(label, _LEFT - 50, row, anchor=1) for row, label in y_ticks]),
        (
            "Grid",
            [_box(_TOP, _BOTTOM, column - 2, column + 2) for column, _ in x_ticks],
        ),
    ]
    foreground = [_text(label, column, _BOTTOM + 100) for column, label in x_ticks]

    heights_by_slot = np.full((figure["n_slots"], heights.shape[1]), np.nan)
    heights_by_slot[slots] = heights
    rows = [_heights_to_pixel_rows(statistic) for statistic in heights_by_slot.T]
    legend_x = _LEFT
    for layer in figure["layers"]:
        element = layer["element"]
        is_line = layer["lower"] == layer["upper"]
        legend_y, half_height = HEIGHT - 130, _STROKE if is_line else 35
        dashes = (
            [(0, _DASH), (2 * _DASH, 3 * _DASH)]
            if element == "Median"
            else [(0, 3 * _DASH)]
        )
        swatch = [
            _box(
                legend_y - half_height,
                legend_y + half_height,
                legend_x + start,
                legend_x + stop,
            )
            for start, stop in dashes
        ]
        image_layers.append(
            (
                element,
                [
                    _rasterise_curve(
                        element, rows[layer["upper"]], rows[layer["lower"]], is_line
                    ),
                    *swatch,
                ],
            )
        )
        foreground.append(_text(element, legend_x + 160, legend_y, anchor=0))
        legend_x += 240 + len(element) * 6 * _DOT

    for row, column in ((_TOP, _LEFT), (_BOTTOM, _RIGHT)):
        foreground += [
            _box(row - 3, row + 3, _LEFT, _RIGHT),
            _box(_TOP, _BOTTOM, column - 3, column + 3),
        ]
    foreground.append(_text(figure["title"], (_LEFT + _RIGHT) / 2, _TOP / 2))
    foreground.append(_text(figure["y_label"], 120, (_TOP + _BOTTOM) / 2, upright=True))
    return _composite_layers([*image_layers, ("Ink", foreground)])


def encode_tiff(image: ImageDeltas) -> bytes:
    """Encode an image as a TIFF file with a 4-bit palette and a single Deflate-compressed strip."""
    strip = deflate_changes(*image, WIDTH // 2, HEIGHT)
    palette = np.zeros((16, 3), dtype="<u2")
    palette[: len(COLOURS)] = np.array(list(COLOURS.values())) * 257
    resolution_offset = 8
    palette_offset = 16
    strip_offset = 16 + palette.nbytes
    data = (
        struct.pack("<2I", DPI, 1) + palette.T.tobytes() + strip + bytes(len(strip) % 2)
    )
    short, long, rational = 3, 4, 5
    # IFD entries (tag, type, count, value): size, bit depth, compression, colour mode, strip, DPI and colour map.
    entries = [
        (256, long, 1, WIDTH),
        (257, long, 1, HEIGHT),
        (258, short, 1, 4),
        (259, short, 1, 8),
        (262, short, 1, 3),
        (273, long, 1, strip_offset),
        (278, long, 1, HEIGHT),
        (279, long, 1, len(strip)),
        (282, rational, 1, resolution_offset),
        (283, rational, 1, resolution_offset),
        (296, short, 1, 2),
        (320, short, palette.size, palette_offset),
    ]
    ifd = struct.pack("<H", len(entries)) + b"".join(
        struct.pack("<2H2I", *entry) for entry in entries
    )
    return struct.pack("<2sHI", b"II", 42, 8 + len(data)) + data + ifd + bytes(4)
