"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node contains main text. Node labels are then decoded jointly, so that no
node is selected inside a dropped element and no element is selected without any of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.llm import arrays, dom
from thawline.llm.frames import deduplicate_by_key, checkpoint_to_scratch
from thawline.sinks.scratch import scratch_folder

_TREES, _DEPTH, _STEP = 16, 5, 0.5


class Forest(NamedTuple):
    """Boosted trees stored as a few kilobytes of arrays, so that a page is parsed and scored in the same task.

    Each array has one row per tree and one column per node. Both child pointers of a leaf point to the leaf itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each sample (column) of the feature matrix."""
        flat_features = features.ravel()
        columns = np.arange(features.shape[1])
        total = np.zeros(len(columns))
        for feature, threshold, children, log_odds in zip(*self):
            node = np.zeros(len(columns), int)
            for _ in range(_DEPTH):
                node = children.ravel()[
                    2 * node
                    + (
                        flat_features[feature[node] * len(columns) + columns]
                        > threshold[node]
                    )
                ]
            total += log_odds[node]
        return total


def _model_to_forest(spark: SparkSession, model: GBTClassificationModel) -> Forest:
    model.save(folder := scratch_folder(spark, "extractor"))
    shape = (model.getNumTrees, 2 << _DEPTH)
    weights = model.treeWeights
    forest = Forest(
        np.zeros(shape, int),
        np.zeros(shape),
        np.zeros((*shape, 2), int),
        np.zeros(shape),
    )
    for tree, node in (
        spark.read.parquet(f"{folder}/data").select("treeID", "nodeData").collect()
    ):
        forest.children[tree, node.id], forest.log_odds[tree, node.id] = (
            node.id,
            2 * weights[tree] * node.prediction,
        )
        if node.leftChild >= 0:
            forest.children[tree, node.id] = node.leftChild, node.rightChild
            forest.feature[tree, node.id] = node.split.featureIndex
            forest.threshold[tree, node.id] = node.split.leftCategoriesOrThreshold[0]
    return forest


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "html"):
        nodes = dom.parse(chunk["html"].to_pylist())
        main_lines = [set(text.split("\n")) for text in chunk["main_text"].to_pylist()]
        is_text = nodes.kind == dom.TEXT
        is_main = np.zeros(len(nodes.kind), bool)
        page_indices = np.cumsum(nodes.depth == 0)[is_text] - 1
        is_main[is_text] = [
            text in main_lines[page_index]
            for text, page_index in zip(nodes.texts, page_indices)
        ]
        features = dom.extract_features(nodes)
        vectors = arrays.lists(features.T.ravel(), np.full(len(is_main), len(features)))
        yield pa.record_batch(
            {
                "features": vectors,
                "label": (dom.subtree_sums(nodes, is_main) > 0).astype(float),
            }
        )


def train_extractor(labelled_pages: DataFrame, sample_pages: int = 5000) -> Forest:
    """Train the extractor on at most ``sample_pages`` rows of ``html`` and ``main_text`` (one line per block).

    Rows containing a null are ignored. ``layouts.generate_training_pages`` builds such rows from unlabelled pages.
    """
    sample = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .orderBy(F.xxhash64("html"))
        .limit(sample_pages)
    )
    examples = checkpoint_to_scratch(
        sample.mapInArrow(
            _build_training_examples, "features array<float>, label double"
        ),
        "node-examples",
    )
    classifier = GBTClassifier(
        maxIter=_TREES, maxDepth=_DEPTH, stepSize=_STEP, minInstancesPerNode=10, seed=0
    )
    return _model_to_forest(
        labelled_pages.sparkSession,
        classifier.fit(examples.withColumn("features", array_to_vector("features"))),
    )


def decode(parent: np.ndarray, depth: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask where each selected node has a selected parent and, unless a leaf, child."""
    depth_order = np.argsort(depth, kind="stable")
    levels = np.split(depth_order, arrays.run_starts(depth[depth_order])[1:])
    gain = log_odds.copy()
    best_child_gain = np.full(len(parent), -np.inf)
    for level in reversed(levels[1:]):
        np.add.at(gain, parent[level], np.maximum(gain[level], 0))
        np.maximum.at(best_child_gain, parent[level], gain[level])
        parents = parent[level][arrays.change_mask(parent[level])]
        gain[parents] += np.minimum(best_child_gain[parents], 0)
    is_selected = gain > 0
    for level in levels[1:]:
        is_selected[level] = is_selected[parent[level]] & (
            is_selected[level] | (gain[level] == best_child_gain[parent[level]])
        )
    return is_selected


def predict_main_texts(pages: list[str | None], forest: Forest) -> list[str]:
    nodes = dom.parse(pages)
    log_odds = np.where(
        dom.subtree_sums(nodes, nodes.chars) > 0,
        forest.predict(dom.extract_features(nodes)),
        -np.inf,
    )
    return nodes.join_texts(decode(nodes.parent, nodes.depth, log_odds))


def extract_main_text(pages: DataFrame, forest: Forest) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each page (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed, and each block becomes one line; ``br``
    ends a block. Null or empty HTML yields an empty text, and malformed HTML is parsed on a best-effort basis. Rows are
    deduplicated by ``page_id``, keeping the maximum ``html`` value. No HTML is shuffled if the ids are unique.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, "html"):
            texts = pa.array(
                predict_main_texts(chunk["html"].to_pylist(), forest), pa.string()
            )
            yield chunk.drop_columns("html").append_column("text", texts)

    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    return deduplicate_by_key(pages, "page_id", "html").mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
