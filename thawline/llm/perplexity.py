"""N-gram perplexity quality filter: rejects text whose perplexity is a high or low outlier for its language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.llm import arrays, kneser_ney
from thawline.llm.frames import get_document_texts, build_lookup, checkpoint_to_scratch

SYMBOLS = b"#*$%&|<>"
_WHITESPACE_FOLD_TABLE = arrays.make_translation_table(arrays.SPACE, lower=False)
_PUNCTUATION_FOLD_TABLE = arrays.make_translation_table(arrays.PUNCTUATION, lower=True)
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Log-scale values are rounded to this step before computing quartiles, which bounds the aggregation's memory use.
_QUARTILE_STEP = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Perplexity bounds lie ``fence`` IQRs beyond each language's quartiles, on a log scale.

    The IQR is floored at ``least_spread`` so that a large number of near-duplicates cannot collapse the bounds.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    fence: float = 3.0
    least_spread: float = 0.04


def _count_repeated_words(words: arrays.TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by a trigram occurring more than once in that text."""
    text_ids = arrays.offsets_to_segment_ids(words.offsets)
    ngram_hashes = arrays.ngram_hashes(arrays.word_hashes(words), _REPEAT_NGRAM_SIZE)
    starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[_REPEAT_NGRAM_SIZE - 1 :]
    )
    per_text_hashes = ngram_hashes[starts] + text_ids[starts].view(np.uint64)
    _, ngram_ids, counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[starts] = counts[ngram_ids] > 1
    return arrays.segment_sums(
        arrays.max_over_covering_windows(is_repeated, _REPEAT_NGRAM_SIZE), words.offsets
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _compute_batch_metrics(piece: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
    words = arrays.split_words(piece["text"], _WHITESPACE_FOLD_TABLE)
    texts = piece["text"].cast(pa.large_binary()).to_pylist()
    # Standalone punctuation is easy to predict. Counting it as words would let menus and tables score like prose.
    n_alnum_words = np.diff(
        arrays.split_words(piece["text"], _PUNCTUATION_FOLD_TABLE).offsets
    )
    return pa.record_batch(
        {
            "doc_id": piece["doc_id"],
            "lang_key": piece["lang_key"],
            "log2_perplexity": bits / (n_alnum_words + 1),
            "n_words": np.diff(words.offsets),
            "word_chars": [
                len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
                for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            "n_dup_lines": list(map(_count_duplicate_lines, texts)),
            "n_repeat_words": _count_repeated_words(words),
        }
    )


def _compute_perplexity_bounds(valid_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-language bounds from all documents that pass the base rules. Exact duplicates count once."""
    bucket = F.round(F.log("log2_perplexity") / _QUARTILE_STEP)
    distinct_scores = valid_docs.select("lang_key", "log2_perplexity").distinct()
    quartiles = distinct_scores.groupBy("lang_key").agg(
        F.percentile(bucket, [0.25, 0.75]).alias("steps")
    )
    q1, q3 = (F.col("steps")[i] * _QUARTILE_STEP for i in (0, 1))
    margin = rules.fence * F.greatest(q3 - q1, F.lit(rules.least_spread))
    return quartiles.select(
        "lang_key",
        F.exp(q1 - margin).alias("band_low"),
        F.exp(q3 + margin).alias("band_high"),
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < rules.least_words) | (
        100 * F.col("n_repeat_words") > rules.most_repeat_percent * n_words
    )


def _texts_with_lang_key(documents: DataFrame) -> DataFrame:
    return get_document_texts(documents, "lang").select(
        "doc_id", "text", F.xxhash64("lang").alias("lang_key")
    )


def train_language_models(
    documents: DataFrame, order: int = 5
) -> kneser_ney.NgramModel:
    """Train one model per ``lang`` on documents (``doc_id``, ``text``, ``lang``), such as a trusted corpus."""
    return kneser_ney.train(
        _texts_with_lang_key(documents).withColumn("language", F.col("lang_key")), order
    )


def _compute_quality_metrics(
    documents: DataFrame, model: kneser_ney.NgramModel | None
) -> DataFrame:
    """Compute per-document metrics, using two-fold cross-scoring if no model is given.

    A model assigns low perplexity to any text it was trained on, so each fold is scored by the other fold's model.
    """
    language = F.col("lang_key")
    fold = F.pmod(F.xxhash64("text"), F.lit(2))
    if model is None:
        model = kneser_ney.train(
            documents.withColumn("language", F.xxhash64(language, fold))
        )
        language = F.xxhash64(language, 1 - fold)
    schema = ", ".join(
        [
            "doc_id long, lang_key long, log2_perplexity double",
            *(f"{name} long" for name in _COUNT_COLUMNS),
        ]
    )
    return kneser_ney.score(
        documents.withColumn("language", language),
        model,
        _compute_batch_metrics,
        schema,
    )


def evaluate_quality(
    documents: DataFrame,
    model: kneser_ney.NgramModel | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute metrics for documents (``doc_id``, ``text``, ``lang``) and apply the quality rules.

    By default, the models are trained on the input documents.

    Returns ``doc_id``; ``n_words`` (split on ASCII whitespace) and their ``word_chars``; ``n_symbols``; ``n_dup_lines``
    (non-blank lines that duplicate an earlier line); ``n_repeat_words``; ``base_failed`` (too few words or too many
    repeats); ``kept``; and the ``log2_perplexity`` per alphanumeric token, with its accepted range ``band_low`` to
    ``band_high``.

    Null or empty text has no words and fails the base rules. A null ``lang`` is treated as its own language. A language
    has no bounds if none of its documents pass the base rules. Rows are deduplicated by ``doc_id``.
    """
    metrics = _compute_quality_metrics(_texts_with_lang_key(documents), model)
    metrics = checkpoint_to_scratch(
        metrics.withColumn("base_failed", _fails_base_rules(rules)), "perplexities"
    )
    bounds = build_lookup(
        _compute_perplexity_bounds(metrics.filter(~F.col("base_failed")), rules),
        ["lang_key"],
        "bands",
    )
    passes_rules = ~F.col("base_failed") & F.col("log2_perplexity").between(
        F.col("band_low"), F.col("band_high")
    )
    return bounds.join(metrics, "doc_id", "left").select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "log2_perplexity",
        "band_low",
        "band_high",
    )
