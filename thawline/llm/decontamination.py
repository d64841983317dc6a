"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window. Two texts that
share ``span`` consecutive words share a full window of k-grams and therefore a fingerprint, so no passage of that
length is missed. Candidates are joined on fingerprint and verified by comparing the actual words in both directions,
so hash collisions cannot cause false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.llm import arrays
from thawline.llm.frames import get_document_texts, checkpoint_to_scratch
from thawline.operators.skew import SkewAwareLookup

_TRANSLATION_TABLE = arrays.make_translation_table(arrays.PUNCTUATION, lower=True)
_BITS_PER_FINGERPRINT = 1024
_MAX_BLOOM_FILTER_BITS = 1 << 28
_MAX_BROADCAST_FINGERPRINTS = 100_000
_FINGERPRINTS_SCHEMA = "n_words long, span long, fingerprint long, position long, before array<binary>, after array<binary>"


def _guaranteed_spans(n_words: np.ndarray, window_size: int) -> np.ndarray:
    """Return each item's winnowing span. Short items round down to a power of two to limit the number of distinct spans."""
    return np.where(
        n_words >= window_size,
        window_size,
        1 << np.log2(np.maximum(n_words, 1)).astype(np.int64),
    )


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams with the minimum hash in any ``span``-word window, keeping ties."""
    k = span // 2 + 1
    kgram_hashes = arrays.ngram_hashes(hashes, k)
    width = span - k + 1
    minima = arrays.max_over_covering_windows(
        arrays.sliding_reduce(np.minimum, kgram_hashes, width), width
    )
    positions = np.flatnonzero(kgram_hashes == minima[: len(kgram_hashes)])
    return positions, kgram_hashes[positions]


def _rows(
    ids: pa.Array,
    words: arrays.TokenizedTexts,
    word_idx: np.ndarray,
    kgram_hashes: np.ndarray,
    span: int,
    window_size: int,
):
    """Build a record batch of fingerprints with their context words, ordered nearest first."""
    text_idx = np.searchsorted(words.offsets, word_idx, "right") - 1
    position = word_idx - words.offsets[text_idx]
    n_words = np.diff(words.offsets)[text_idx]

    def gather_context(
        start_idx: np.ndarray, step: int, counts: np.ndarray
    ) -> pa.Array:
        context_idx = np.repeat(start_idx, counts) + step * arrays.concat_ranges(
            0, counts
        )
        return arrays.lists(
            arrays.slice_bytes(
                words.data, words.starts[context_idx], words.ends[context_idx]
            ),
            counts,
        )

    return pa.record_batch(
        {
            "id": ids.take(text_idx),
            "n_words": n_words,
            "span": np.full(len(word_idx), span),
            "fingerprint": kgram_hashes.view(np.int64),
            "position": position,
            "before": gather_context(
                word_idx - 1, -1, np.minimum(position, window_size - 1)
            ),
            "after": gather_context(
                word_idx, 1, np.minimum(n_words - position, window_size)
            ),
        }
    )


def _item_fingerprints(benchmark: DataFrame, window_size: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, "text"):
            words = arrays.split_words(chunk["text"], _TRANSLATION_TABLE)
            hashes = arrays.word_hashes(words)
            n_words = np.diff(words.offsets)
            spans = np.repeat(_guaranteed_spans(n_words, window_size), n_words)
            for span in np.unique(spans).tolist():
                word_idx, kgram_hashes = winnow(hashes, span)
                yield _rows(
                    chunk["item_id"],
                    words,
                    word_idx[spans[word_idx] == span],
                    kgram_hashes[spans[word_idx] == span],
                    span,
                    window_size,
                )

    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    fingerprints = items.mapInArrow(
        fingerprint_batches, f"id string, {_FINGERPRINTS_SCHEMA}"
    ).select(
        "span",
        "fingerprint",
        F.col("id").alias("item_id"),
        F.least("n_words", F.lit(window_size)).alias("needed"),
        F.col("before").alias("item_before"),
        F.col("after").alias("item_after"),
    )
    return checkpoint_to_scratch(fingerprints.distinct(), "item-fingerprints")


def _build_bloom_filter(
    item_fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    """Build a single-hash Bloom filter of at most 32 MB. False positives only let more rows reach the join."""
    n_bits = min(
        _BITS_PER_FINGERPRINT << n_fingerprints.bit_length(), _MAX_BLOOM_FILTER_BITS
    )
    bits = item_fingerprints.select(
        F.col("fingerprint").bitwiseAND(n_bits - 1).alias("bit")
    )
    bitmasks = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _document_fingerprints(
    documents: DataFrame,
    bloom_filter: np.ndarray,
    spans: Sequence[int],
    window_size: int,
) -> DataFrame:
    """Return the fingerprints that pass the Bloom filter, plus a word-count row with a null fingerprint per document."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitset = broadcast_filter.value
        for chunk in arrays.iter_chunks(batches, "text"):
            words = arrays.split_words(chunk["text"], _TRANSLATION_TABLE)
            hashes = arrays.word_hashes(words)
            tables = [
                pa.table({"id": chunk["doc_id"], "n_words": np.diff(words.offsets)})
            ]
            for span in spans:
                word_idx, kgram_hashes = winnow(hashes, span)
                is_candidate = (
                    bitset[(kgram_hashes >> 6) & (len(bitset) - 1)]
                    >> (kgram_hashes & 63)
                    & 1
                ).astype(bool)
                tables.append(
                    pa.table(
                        _rows(
                            chunk["doc_id"],
                            words,
                            word_idx[is_candidate],
                            kgram_hashes[is_candidate],
                            span,
                            window_size,
                        )
                    )
                )
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    fingerprints = documents.mapInArrow(
        fingerprint_batches, f"id long, {_FINGERPRINTS_SCHEMA}"
    )
    return checkpoint_to_scratch(
        fingerprints.withColumnRenamed("id", "doc_id").drop("span"),
        "document-fingerprints",
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _find_matching_spans(
    doc_fingerprints: DataFrame, item_lookup: SkewAwareLookup
) -> DataFrame:
    """Find the word spans that a document shares with a benchmark item and that cover at least one full item window."""
    candidates = item_lookup.join(
        doc_fingerprints.dropna(subset="fingerprint"), F.struct("doc_id", "position")
    )
    first_pos = F.col("position") - _common_prefix_length("before", "item_before")
    last_pos = F.col("position") + _common_prefix_length("after", "item_after") - 1
    matches = candidates.filter(last_pos - first_pos + 1 >= F.col("needed"))
    return matches.select(
        "doc_id", "item_id", F.sequence(first_pos, last_pos).alias("positions")
    )


def compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 13, percent: int = 5
) -> DataFrame:
    """Measure the overlap of each document (``doc_id``, ``text``) with benchmark items (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII
    case and ASCII punctuation. Returns ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a matching
    window), ``hit_words`` (their zero-based positions), ``item_ids`` (sorted, as strings) and ``contaminated`` (true if
    at least one word, and at least ``percent`` percent of all words, match).

    Null and empty texts have no words and match nothing. Documents are deduplicated by id. If an item has several
    texts, all are searched and its id is listed once. Items with a null id still match but are omitted from
    ``item_ids``.
    """
    item_fingerprints = _item_fingerprints(benchmark, window_size)
    spans = item_fingerprints.agg(F.collect_set("span")).first()[0] or [window_size]
    item_lookup = SkewAwareLookup(
        item_fingerprints.drop("span"), ["fingerprint"], _MAX_BROADCAST_FINGERPRINTS
    )
    doc_fingerprints = _document_fingerprints(
        get_document_texts(documents),
        _build_bloom_filter(item_fingerprints, item_lookup.n_rows),
        spans,
        window_size,
    )

    word_counts = doc_fingerprints.filter(F.col("fingerprint").isNull()).select(
        "doc_id", "n_words"
    )
    counts_and_matches = word_counts.unionByName(
        _find_matching_spans(doc_fingerprints, item_lookup), allowMissingColumns=True
    )
    doc_stats = counts_and_matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("positions")))).alias(
            "hit_words"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit = F.size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))
    return doc_stats.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})
