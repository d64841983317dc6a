"""Toxicity classification based on compression distance.

Each window of a text is compressed with two dictionaries, one trained on toxic text and one on non-toxic text. A window
is toxic if the toxic dictionary's compression gain reaches a threshold. A text is scored by its most toxic passage. The
threshold and the mapping from toxic windows to a probability are calibrated on labelled texts held out from dictionary
training.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.llm import arrays
from thawline.llm.dictionaries import Dictionaries, index_stems, train_dictionaries
from thawline.llm.frames import get_document_texts, checkpoint_to_scratch

_N_FOLDS = 4
# A matched letter saves two bytes. A one-byte gain is just an artifact of rounding bits to bytes.
_THRESHOLDS = range(2, 9)
_PASSAGE_WINDOWS = 20
_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 30


def _extract_features(
    gains: np.ndarray, offsets: np.ndarray, threshold: int
) -> np.ndarray:
    """Return, per text, an intercept term and the square root of the highest toxic-window fraction in any passage.

    A text shorter than a passage counts as one passage. A fraction over the whole text would dilute a toxic passage,
    and a raw count would accumulate scattered false positives.
    """
    n_windows = np.diff(offsets)
    text_indices = arrays.offsets_to_segment_ids(offsets)
    prefix_sums = arrays.lengths_to_offsets(gains >= threshold)
    passage_ends = np.minimum(
        np.arange(len(gains)) + _PASSAGE_WINDOWS, offsets[1:][text_indices]
    )
    max_toxic_counts = np.zeros(len(n_windows), np.int64)
    np.maximum.at(
        max_toxic_counts, text_indices, prefix_sums[passage_ends] - prefix_sums[:-1]
    )
    toxic_fraction = max_toxic_counts / np.clip(n_windows, 1, _PASSAGE_WINDOWS)
    return np.stack([np.ones(len(toxic_fraction)), np.sqrt(toxic_fraction)], axis=1)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a weighted, L2-regularized logistic regression and return its log loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        p = _logistic(features @ coefficients)
        hessian = (
            features.T * weights * p * (1 - p)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian,
            features.T @ (weights * (p - is_toxic)) + _RIDGE_PENALTY * coefficients,
        )
    return (
        weights
        @ np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ coefficients)),
        coefficients,
    )


class ToxicityModel(NamedTuple):
    """Two 64 kB dictionaries and their calibration parameters, small enough to serialize with each task."""

    dictionaries: Dictionaries
    threshold: int
    coefficients: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _logistic(
            _extract_features(*self.dictionaries.gains(texts), self.threshold)
            @ self.coefficients
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text has a toxic passage. Null or empty text is scored as having none."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return toxicity(text.cast("string"))


def fit(texts: pa.Array, is_toxic: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Train a model on a sample, where ``weights`` is the number of labelled texts each sampled text represents."""
    stem_index = index_stems(texts)
    fold_ids = np.arange(len(texts)) % _N_FOLDS
    out_of_fold_gains = [
        train_dictionaries(
            stem_index, is_toxic & (fold_ids != fold), ~is_toxic & (fold_ids != fold)
        ).gains(texts.filter(fold_ids == fold))
        for fold in range(_N_FOLDS)
    ]
    fold_order = np.argsort(fold_ids, kind="stable")
    fits = {}
    for threshold in _THRESHOLDS:
        features = np.concatenate(
            [_extract_features(*gains, threshold) for gains in out_of_fold_gains]
        )
        fits[threshold] = _fit_logistic_regression(
            features, is_toxic[fold_order], weights[fold_order] / weights.max(initial=1)
        )
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(
        train_dictionaries(stem_index, is_toxic, ~is_toxic),
        best_threshold,
        fits[best_threshold][1],
    )


def _sample_labelled_documents(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample document ids in text-hash order, up to the document or byte limit, and add a sampling ``weight``."""
    candidates = (
        labelled.filter(F.col("n_bytes") <= max_bytes)
        .orderBy("hash")
        .limit(max_documents)
        .toArrow()
    )
    sample = candidates.filter(
        np.cumsum(candidates["n_bytes"].to_numpy()) <= max_bytes
    ).select(["doc_id", "toxic"])
    return sample.append_column(
        "weight", pa.array(np.full(len(sample), labelled.count() / max(len(sample), 1)))
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 3000,
    sample_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Train on the documents (``doc_id``, ``text``) that have a 0 or 1 label in ``labels`` (``doc_id``, ``toxic``).

    Whole texts are sampled by hash, up to ``sample_documents`` and ``sample_bytes`` per class. Identical texts are
    deduplicated and count as toxic if any of their labels is toxic. Null labels and labels with no matching document
    are ignored. With no labels every text scores 0.5, and with only one class every text is assigned to that class.
    """
    documents = get_document_texts(documents)
    doc_metadata = documents.select(
        "doc_id",
        F.xxhash64("text").alias("hash"),
        F.octet_length("text").alias("n_bytes"),
    )
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    by_text = doc_metadata.join(valid_labels, "doc_id").groupBy("hash", "n_bytes")
    labelled = checkpoint_to_scratch(
        by_text.agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")),
        "labelled",
    )
    class_dfs = (
        labelled.filter(F.col("toxic") == is_toxic) for is_toxic in (False, True)
    )
    sampled_ids = pa.concat_tables(
        _sample_labelled_documents(class_df, sample_documents, sample_bytes)
        for class_df in class_dfs
    ).combine_chunks()
    sample = documents.join(
        F.broadcast(documents.sparkSession.createDataFrame(sampled_ids)), "doc_id"
    )
    sample = sample.toArrow().sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    model = fit(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        sample["weight"].to_numpy(),
    )
    # Arrow would otherwise hold on to the training memory for the lifetime of the session.
    pa.default_memory_pool().release_unused()
    return model
