"""Exact substring deduplication using run-length indexes.

A corpus is too large for one index, so it is sharded in a way that preserves every match. A *window* is a substring of
the minimum match length, and its *anchor* (minimizer) is the smallest hash of its k-grams; equal windows have equal
anchors. Adjacent windows with the same anchor form a *segment*. Segments are sharded by anchor, skipping anchors that
occur only once in the corpus, and each shard's index marks the windows that have an earlier occurrence.

Duplicates would skew the shards, so whole texts and segments with a frequent anchor are deduplicated first.

A *mark* is a signed range of window start offsets. A window is a repeat if its marks sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.llm import arrays
from thawline.llm.census import CorpusCounts
from thawline.llm.frames import get_document_texts, build_lookup, checkpoint_to_scratch
from thawline.llm.run_index import RunIndex

# Segments whose anchor occurs more often than this are deduplicated before indexing.
FREQUENT_ANCHOR_THRESHOLD = 16
SHARD_SEGMENTS = 2048
MOST_SEGMENTS_PER_ANCHOR = 8192
_MAX_WINDOWS_PER_SEGMENT = 128
_HASH_CHUNK_SIZE = 1 << 15
_MARKS_SCHEMA = "doc_id long, start long, end long"


class Segments(NamedTuple):
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    has_anchor_twice: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each position, and whether it is the hash of the window's last k-gram."""
    hashes = arrays.sliding_uint64(np.pad(data, (0, length))) * arrays.GOLDEN
    width = 8
    hashes ^= hashes >> 29
    while 6 * width <= length:
        hashes = hashes[:-width] * (arrays.GOLDEN + width) + hashes[width:]
        width = 2 * width
    anchors = arrays.sliding_reduce(np.minimum, hashes, length - width + 1)[: len(data)]
    return anchors, anchors == hashes[length - width :][: len(data)]


def _find_segments(texts: pa.Array, length: int) -> Segments:
    data, offsets = arrays.to_utf8_buffers(texts)
    anchors = np.zeros(len(data) + 1, np.uint64)
    ends_with_anchor = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), _HASH_CHUNK_SIZE):
        end = min(start + _HASH_CHUNK_SIZE + length, len(data))
        anchors[start:end], ends_with_anchor[start:end] = _compute_anchors(
            data[start:end], length
        )

    is_boundary = arrays.change_mask(anchors)
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - length + 1, offsets[:-1])
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    has_anchor_twice = np.zeros(len(boundaries), bool)
    has_anchor_twice[
        np.searchsorted(boundaries, np.flatnonzero(ends_with_anchor & ~is_boundary)) - 1
    ] = True
    has_full_window = (
        boundaries[:-1] + length
        <= offsets[np.searchsorted(offsets, boundaries[:-1], "right")]
    )

    n_segments = has_full_window * -(-np.diff(boundaries) // _MAX_WINDOWS_PER_SEGMENT)
    run_ids = np.repeat(np.arange(len(n_segments)), n_segments)
    starts = boundaries[run_ids] + _MAX_WINDOWS_PER_SEGMENT * arrays.concat_ranges(
        0, n_segments
    )
    ends = (
        np.minimum(starts + _MAX_WINDOWS_PER_SEGMENT, boundaries[run_ids + 1])
        + length
        - 1
    )
    return Segments(
        arrays.mix64(anchors[starts]),
        starts,
        ends,
        has_anchor_twice[run_ids],
        data,
        offsets,
    )


def _select_shared_segments(
    doc_ids: pa.Array, found: Segments, counts: np.ndarray
) -> pa.Table:
    is_shared = (counts > 1) | found.has_anchor_twice
    text_ids = np.searchsorted(found.offsets, found.starts[is_shared], "right") - 1
    return pa.table(
        {
            "anchor": found.keys[is_shared].view(np.int64),
            "bytes": arrays.slice_bytes(
                found.data, found.starts[is_shared], found.ends[is_shared]
            ),
            "doc_id": doc_ids.take(text_ids),
            "start": found.starts[is_shared] - found.offsets[text_ids],
            "is_frequent": counts[is_shared] > FREQUENT_ANCHOR_THRESHOLD,
        }
    )


def _mark_repeats_with_index(
    segments: DataFrame, n_segments: int, length: int
) -> DataFrame:
    def mark_shard_repeats(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        index = RunIndex(*arrays.to_utf8_buffers(shard["bytes"].combine_chunks()))
        starts, ends, span_offsets = arrays.find_flagged_runs(
            index.repeats(length), index.offsets
        )
        segment_ids = arrays.offsets_to_segment_ids(span_offsets)
        shift = (shard["start"].to_numpy() - index.offsets[:-1])[segment_ids]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(segment_ids),
                "start": starts + shift,
                "end": ends + shift,
            }
        )

    sharded = segments.withColumn(
        "shard", F.pmod("anchor", F.lit(n_segments // SHARD_SEGMENTS + 1))
    ).drop("anchor")
    return (
        sharded.groupBy("shard")
        .applyInArrow(mark_shard_repeats, _MARKS_SCHEMA)
        .withColumn("sign", F.lit(1))
    )


def _mark_whole_segments(segments: DataFrame, length: int, sign: int) -> DataFrame:
    end = F.col("start") + F.length("bytes") - length + 1
    return segments.select(
        "doc_id", "start", end.alias("end"), F.lit(sign).alias("sign")
    )


def _get_first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct("doc_id", "start")).alias("at"))
        .select(*keys, "at.*")
    )


def _mark_first_occurrences(segments: DataFrame, length: int) -> DataFrame:
    """Emit a negative mark for each window's first occurrence. This distributes anchors too large for one shard."""
    offset = F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("offset")
    windows = segments.select("*", offset).select(
        F.unhex(F.md5(F.substring("bytes", F.col("offset") + 1, length))).alias(
            "digest"
        ),
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
    )
    return _get_first_occurrences(windows, "digest").select(
        "doc_id", "start", (F.col("start") + 1).alias("end"), F.lit(-1)
    )


def _compute_repeat_marks(documents: DataFrame, length: int) -> DataFrame:
    corpus_counts = CorpusCounts(documents)
    schema = "anchor long, bytes binary, doc_id long, start long, is_frequent boolean"
    segments = checkpoint_to_scratch(
        corpus_counts.apply(
            partial(_find_segments, length=length), _select_shared_segments, schema
        ),
        "segments",
    )
    frequent, rare = (
        segments.filter(F.col("is_frequent") == flag).drop("is_frequent")
        for flag in (True, False)
    )

    distinct_segments = checkpoint_to_scratch(
        _get_first_occurrences(frequent, "anchor", "bytes"), "distinct-segments"
    )
    anchor_counts = distinct_segments.groupBy("anchor").count()
    skewed_anchors = build_lookup(
        anchor_counts.filter(F.col("count") > MOST_SEGMENTS_PER_ANCHOR),
        ["anchor"],
        "huge-anchors",
    )
    indexable, skewed = (
        skewed_anchors.join(distinct_segments, "bytes", how)
        for how in ("left_anti", "left_semi")
    )
    duplicate_docs = corpus_counts.copies.filter(F.col("n_bytes") >= length)
    marks = [
        _mark_repeats_with_index(
            rare.unionByName(indexable),
            rare.count() + distinct_segments.count(),
            length,
        ),
        _mark_whole_segments(frequent, length, 1),
        _mark_whole_segments(indexable, length, -1),
        _mark_first_occurrences(skewed, length),
        duplicate_docs.select(
            "doc_id", F.lit(0), F.col("n_bytes") - length + 1, F.lit(1)
        ),
    ]
    by_document = reduce(DataFrame.union, marks).groupBy("doc_id")
    return checkpoint_to_scratch(
        by_document.agg(
            F.collect_list(F.struct("start", "end", "sign")).alias("marks")
        ),
        "marks",
    )


def _remove_marked_spans(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = arrays.to_utf8_buffers(batch["text"])
    doc_starts = np.repeat(offsets[:-1], batch["marks"].value_lengths().fill_null(0))
    start, end, sign = (
        field.to_numpy() for field in batch["marks"].flatten().flatten()
    )
    deltas = np.zeros(len(data) + 1, np.int8)
    np.add.at(
        deltas,
        np.concatenate([doc_starts + start, doc_starts + end]),
        np.concatenate([sign, -sign]).astype(np.int8),
    )
    is_removed = (
        arrays.max_over_covering_windows(np.cumsum(deltas, dtype=np.int8), length)[
            : len(data)
        ]
        > 0
    )

    starts, ends, span_offsets = arrays.find_flagged_runs(is_removed, offsets)
    doc_starts = offsets[arrays.offsets_to_segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": arrays.lists(spans, np.diff(span_offsets)),
            "kept": arrays.pack_binary(
                data[~is_removed],
                offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def remove_repeated_passages(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every ``length``-byte substring that has an earlier occurrence from documents (``doc_id``, ``text``).

    Occurrences are ordered by ``doc_id``, then byte offset. Substrings may overlap, never span documents, and are
    matched against the original input. Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte ranges,
    and the ``kept`` UTF-8 bytes; a span may end inside a multi-byte character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Rows are deduplicated by ``doc_id``
    first, so duplicate rows do not count as repeats of each other.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_marked_spans(chunk, length)
            for chunk in arrays.iter_chunks(batches, "text")
        )

    documents = get_document_texts(documents)
    marked = documents.join(_compute_repeat_marks(documents, length), "doc_id", "left")
    return marked.mapInArrow(
        remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )
