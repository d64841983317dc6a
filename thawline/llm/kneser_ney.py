"""An interpolated, modified Kneser-Ney model of byte n-grams per language (Chen and Goodman 1998).

Spark counts every n-gram of every document and estimates the model without pruning or sampling. Byte n-grams need no
vocabulary or tokenization, and each is packed into one little-endian integer. The model is a table of sorted hash
arrays with two kinds of entries: the discounted probability of an n-gram, and the backoff weight of a context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.llm import arrays
from thawline.llm.census import assign_blocks
from thawline.llm.frames import build_lookup, checkpoint_to_scratch, total_text_bytes

MAX_ORDER = 6
MAX_BROADCAST_ENTRIES = 6_000_000
_ENTRIES_PER_ARRAY = 1 << 14
_CHUNK_BYTES = 2 << 20
# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
# Discounts for counts 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# An entry's top byte holds its order, plus this flag if it is a context.
_CONTEXT_TAG = 8

ScoreSummarizer = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


class NgramModel(NamedTuple):
    """A trained model. ``table`` holds arrays of ``hashes`` and ``values``, globally hash-sorted in ``shard`` order."""

    table: DataFrame
    order: int


def _group_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each language in each batch with an iterator over chunks of its documents."""
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            yield language, arrays.iter_chunks(
                [batch.filter(languages == language)], "text", _CHUNK_BYTES
            )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and at each end-of-text marker, along with per-text offsets."""
    data, offsets = arrays.to_utf8_buffers(
        pc.binary_join_element_wise(
            _START * (order - 1), texts.cast(pa.binary()), _END, b""
        )
    )
    cross_boundary_indices = arrays.concat_ranges(
        offsets[1:] - order + 1, np.full(len(texts), order - 1)
    )
    ngrams = np.delete(
        arrays.sliding_uint64(data) & arrays.LOW_BYTE_MASKS[order],
        cross_boundary_indices,
    )
    return ngrams.view(np.int64), offsets - (order - 1) * np.arange(len(offsets))


def _hash_with_language(languages: np.ndarray | int, entries: np.ndarray) -> np.ndarray:
    return arrays.mix64(
        (arrays.mix64(entries.view(np.uint64)).view(np.int64) ^ languages).view(
            np.uint64
        )
    ).view(np.int64)


def _entry_hashes(
    language: int, ngrams: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    contexts = ngrams & int(arrays.LOW_BYTE_MASKS[n - 1])
    return _hash_with_language(language, ngrams | n << 56), _hash_with_language(
        language, contexts | (n + _CONTEXT_TAG) << 56
    )


def _count_ngrams(documents: DataFrame, order: int) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, chunks in _group_by_language(batches):
            chunk_counts = (
                np.unique(_extract_ngrams(chunk["text"], order)[0], return_counts=True)
                for chunk in chunks
            )
            ngrams, counts = map(np.concatenate, zip(*chunk_counts))
            ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
            counts = np.bincount(ngram_indices, counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "language": np.full(len(ngrams), language),
                    "gram": ngrams,
                    "c": counts,
                }
            )

    partial_counts = documents.select("language", "text").mapInArrow(
        count_per_batch, "language long, gram long, c long"
    )
    return checkpoint_to_scratch(
        partial_counts.groupBy("language", "gram").agg(F.sum("c").alias("c")),
        "gram-counts",
    )


def _adjusted_counts(highest_order_counts: DataFrame, order: int) -> DataFrame:
    """Return counts ``c`` for all orders ``n``. Lower orders use continuation counts, except at the start of a text."""
    levels = [highest_order_counts]
    suffix = F.shiftright("gram", 8)
    for _ in range(order - 1):
        adjusted_count = F.sum(
            F.when(suffix.bitwiseAND(255) == ord(_START), F.col("c")).otherwise(1)
        )
        levels.append(
            levels[-1]
            .groupBy("language", suffix.alias("gram"))
            .agg(adjusted_count.alias("c"))
        )
    tagged_levels = (
        level.withColumn("n", F.lit(order - n_dropped))
        for n_dropped, level in enumerate(levels)
    )
    return checkpoint_to_scratch(
        reduce(DataFrame.union, tagged_levels), "adjusted-counts"
    )


def _estimate_discounts() -> Column:
    """Estimate the three discounts for one language and order from the number of n-grams with counts 1 to 4."""
    counts_of_counts = {k: F.count_if(F.col("c") == k) for k in (1, 2, 3, 4)}
    y = F.try_divide(counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2])
    estimates = (
        k - (k + 1) * y * F.try_divide(counts_of_counts[k + 1], counts_of_counts[k])
        for k in (1, 2, 3)
    )
    return F.array(
        *(
            F.when(d > 0, d).otherwise(fallback)
            for d, fallback in zip(estimates, _FALLBACK_DISCOUNTS)
        )
    )


def train(documents: DataFrame, order: int = 5) -> NgramModel:
    """Train a model on ``text`` for each ``language``, a 64-bit key. Neither column may be null.

    N-gram counts are pre-aggregated within each task and a context has at most 256 rows, so there is no key skew.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    counts = _adjusted_counts(_count_ngrams(documents, order), order)
    group_keys = ["language", "n"]
    discounts = build_lookup(
        counts.groupBy(*group_keys).agg(_estimate_discounts().alias("discounts")),
        group_keys,
        "discounts",
    )
    ngrams = discounts.join(counts, "gram").select(
        "language",
        "c",
        F.get("discounts", F.least("c", F.lit(3)).cast("int") - 1).alias("discount"),
        F.expr("gram | shiftleft(bigint(n), 56)").alias("entry"),
        F.expr(
            f"gram & (shiftleft(1L, 8 * (n - 1)) - 1) | shiftleft(bigint(n + {_CONTEXT_TAG}), 56)"
        ).alias("context"),
    )
    context_window = Window.partitionBy("language", "context")
    total = F.sum("c").over(context_window)
    ngram_entry = F.struct(
        "entry", ((F.col("c") - F.col("discount")) / total).alias("value")
    )
    backoff_entry = F.struct(
        F.col("context").alias("entry"),
        (F.sum("discount").over(context_window) / total).alias("value"),
    )
    row_entries = F.when(
        F.col("entry") == F.min("entry").over(context_window),
        F.array(ngram_entry, backoff_entry),
    ).otherwise(F.array(ngram_entry))
    entries = ngrams.select("language", row_entries.alias("both")).select(
        "language", F.inline("both")
    )

    @F.arrow_udf("long")
    def hash_entries(languages: pa.Array, entries: pa.Array) -> pa.Array:
        return pa.array(_hash_with_language(languages.to_numpy(), entries.to_numpy()))

    pairs = entries.select(
        hash_entries("language", "entry").alias("hashes"),
        F.col("value").alias("values"),
    )
    shard = F.shiftright(
        "hashes", 63 - (counts.count() // _ENTRIES_PER_ARRAY).bit_length()
    ).alias("shard")
    shards = pairs.groupBy(shard).agg(
        F.sort_array(F.collect_list(F.struct("hashes", "values"))).alias("sorted")
    )
    return NgramModel(
        checkpoint_to_scratch(
            shards.select("shard", "sorted.hashes", "sorted.values"), "ngram-model"
        ),
        order,
    )


class _LocalModel(NamedTuple):
    """A task-local copy of the model, or of the subset needed to score a block of texts."""

    hashes: np.ndarray
    values: np.ndarray

    def _get(self, query_hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(query_hashes), default)
        indices = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )

    def _probabilities(self, language: int, ngrams: np.ndarray, n: int) -> np.ndarray:
        """Return P(last byte | preceding bytes) for each n-gram. Sorted input keeps equal suffixes adjacent."""
        if n == 0:
            return np.full(len(ngrams), 1 / 256)
        run_starts = arrays.run_starts(ngrams)
        ngram_hashes, context_hashes = _entry_hashes(language, ngrams[run_starts], n)
        lower_order_probs = self._probabilities(
            language, ngrams[run_starts] >> 8, n - 1
        )
        return np.repeat(
            self._get(ngram_hashes, 0.0)
            + self._get(context_hashes, 1.0) * lower_order_probs,
            np.diff(run_starts, append=len(ngrams)),
        )

    def bits(self, language: int, texts: pa.Array, order: int) -> np.ndarray:
        ngrams, offsets = _extract_ngrams(texts, order)
        tagged_ngrams = np.sort(
            (ngrams << 16 | arrays.offsets_to_segment_ids(offsets)).view(np.uint64)
        )
        probabilities = self._probabilities(
            language, (tagged_ngrams >> 16).view(np.int64), order
        )
        return -np.bincount(
            tagged_ngrams.view(np.int64) & 0xFFFF, np.log2(probabilities)
        )


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    model: _LocalModel,
    order: int,
    summarize: ScoreSummarizer,
):
    for language, chunks in _group_by_language(batches):
        yield from (
            summarize(chunk, model.bits(language, chunk["text"], order))
            for chunk in chunks
        )


def _score_by_blocks(
    documents: DataFrame, model: NgramModel, summarize: ScoreSummarizer, schema: str
) -> DataFrame:
    """Score documents in blocks, joining each block to only the model entries it needs."""
    order = model.order

    def get_required_hashes(block: pa.Table) -> pa.Table:
        hash_arrays = []
        for language, chunks in _group_by_language(block.to_batches()):
            ngrams = np.unique(
                np.concatenate(
                    [
                        np.unique(_extract_ngrams(chunk["text"], order)[0])
                        for chunk in chunks
                    ]
                )
            )
            for n_dropped in range(order):
                hash_arrays += _entry_hashes(
                    language, np.unique(ngrams >> 8 * n_dropped), order - n_dropped
                )
        hashes = np.unique(np.concatenate(hash_arrays))
        return pa.table(
            {"block": np.full(len(hashes), block["block"][0].as_py()), "hashes": hashes}
        )

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        local_model = _LocalModel(
            *(
                column.to_numpy()
                for column in entries.sort_by("hashes")
                .select(_LocalModel._fields)
                .columns
            )
        )
        return pa.Table.from_batches(
            _score_batches(block.to_batches(), local_model, order, summarize)
        )

    blocks = assign_blocks(documents, total_text_bytes(documents)).groupBy("block")
    entries = model.table.select(F.inline(F.arrays_zip("hashes", "values")))
    block_entries = blocks.applyInArrow(
        get_required_hashes, "block long, hashes long"
    ).join(entries.hint("merge"), "hashes")
    return blocks.cogroup(block_entries.groupBy("block")).applyInArrow(
        score_block, schema
    )


def _concat_shards(model: NgramModel, column: str) -> np.ndarray:
    """Collect one column's arrays and concatenate them in shard order, without extra copies."""
    shard_ids, shard_arrays = model.table.select("shard", column).toArrow().columns
    return np.concatenate(
        [shard_arrays[row].values for row in np.argsort(shard_ids).tolist()] or [[]]
    )


def score(
    documents: DataFrame, model: NgramModel, summarize: ScoreSummarizer, schema: str
) -> DataFrame:
    """Return ``summarize(chunk, bits)`` over all documents, where ``bits`` is each text's negative log2 probability.

    Models with up to ``MAX_BROADCAST_ENTRIES`` entries are broadcast and larger ones are joined, with identical
    results. Text in an unseen language scores eight bits per byte.
    """
    order = model.order
    if (
        model.table.agg(F.sum(F.size("hashes"))).first()[0] or 0
    ) > MAX_BROADCAST_ENTRIES:
        return _score_by_blocks(documents, model, summarize, schema)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        [_concat_shards(model, name) for name in _LocalModel._fields]
    )
    return documents.mapInArrow(
        lambda batches: _score_batches(
            batches, _LocalModel(*broadcast_model.value), order, summarize
        ),
        schema,
    )
