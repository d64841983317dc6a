"""An exact Jaccard self-join on word shingles, with prefix filters under several global orderings (Rong et al. 2013).

If two sets meet the similarity threshold, their short prefixes overlap under any ordering of the shingles. Candidates
are generated from the rarest-first prefixes, and must also pass the most-frequent-first and random prefix filters
before verification. Every ordering begins with the shingles unique to one text, so those are counted but never stored.

``find_similar_pairs`` returns every similar pair, which is quadratic in the size of a near-duplicate cluster.

``find_similar_groups`` never generates a pair that is already connected. Documents containing a shingle are first
compared with that shingle's pivot, which connects a near-duplicate cluster in linear work. Only pairs from different
components then remain to be compared. Joins on a shingle or a pivot use checkpointed tables, so adaptive query
execution can split skewed partitions.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.llm import arrays
from thawline.llm.census import CorpusCounts
from thawline.llm.components import connected_components
from thawline.llm.frames import get_document_texts, build_lookup, checkpoint_to_scratch

_TRANSLATION_TABLE = arrays.make_translation_table(arrays.SPACE, lower=True)
_PIVOT_PASSES = 4
_SETS_SCHEMA = "doc_id long, size long, shared array<long>, prefixes array<array<long>>"
# A cell groups postings that the filters treat identically. ``rest`` counts the set's shingles from this one onward.
_CELL_KEY = ["component", "size", "rest"]


class ShingleSets(NamedTuple):
    keys: np.ndarray
    offsets: np.ndarray


def _build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    words = arrays.split_words(texts, _TRANSLATION_TABLE)
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    hashes = np.insert(
        arrays.word_hashes(words), np.repeat(words.offsets[1:], padding), 0
    )
    counts = np.maximum(n_words + padding - width + 1, 0)
    shingles = arrays.ngram_hashes(hashes, width)[
        arrays.concat_ranges(arrays.lengths_to_offsets(n_words + padding)[:-1], counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = arrays.change_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets])


def _with_prefixes(
    doc_ids: pa.Array, sets: ShingleSets, counts: np.ndarray, percent: int
) -> pa.Table:
    """Return each set's size, plus its shared shingles and their three prefixes if it shares enough for a match."""
    sizes = np.diff(sets.offsets)
    n_shared = arrays.segment_sums(counts > 1, sets.offsets)
    n_prefix = np.clip(n_shared - -(-percent * sizes // 100) + 1, 0, n_shared)
    n_shared[n_prefix == 0] = 0
    is_shared = (counts > 1) & np.repeat(n_prefix > 0, sizes)
    keys = sets.keys[is_shared]
    counts = counts[is_shared].astype(np.int64)
    offsets = arrays.lengths_to_offsets(n_shared)

    set_ids = arrays.offsets_to_segment_ids(offsets)
    ranks = arrays.concat_ranges(0, n_prefix)
    rarest_first = np.argsort(set_ids << 32 | counts, kind="stable")
    random_order = np.lexsort([arrays.mix64(keys), set_ids])
    head = np.repeat(offsets[:-1], n_prefix) + ranks
    tail = np.repeat(offsets[1:], n_prefix) - 1 - ranks
    prefix_indices = [rarest_first[head], rarest_first[tail], random_order[head]]
    prefixes_by_order = pa.concat_arrays(
        [
            arrays.lists(keys[indices].view(np.int64), n_prefix)
            for indices in prefix_indices
        ]
    )
    prefixes_by_doc = prefixes_by_order.take(
        np.arange(len(prefixes_by_order)).reshape(len(prefix_indices), -1).T.ravel()
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "shared": arrays.lists(keys.view(np.int64), n_shared),
            "prefixes": arrays.lists(
                prefixes_by_doc, np.full(len(sizes), len(prefix_indices))
            ),
        }
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != "shingle"}
    )


class _SimilarityJoin:
    def __init__(self, sets: DataFrame, percent: int):
        self._sets = sets.filter(F.size("shared") > 0)
        self._percent = percent
        # Positional filter: from their first common shingle on, both sets need enough shingles to reach the overlap.
        self._may_link = self._is_enough(
            F.least("rest", "other_rest"), F.col("other_size")
        )
        self._may_be_smaller = self._is_enough(F.col("rest"), F.col("size"))

    def _is_enough(self, overlap: Column, other_size: Column) -> Column:
        return 100 * overlap >= self._percent * (F.col("size") + other_size - overlap)

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that pass every prefix filter and the exact Jaccard check."""
        pairs = candidates.select("doc_id", "other_doc_id").distinct()
        set_pairs = pairs.join(self._sets, "doc_id").join(
            _with_other_prefix(self._sets), "other_doc_id"
        )
        prefixes_overlap = F.array_min(
            F.zip_with(
                "prefixes",
                "other_prefixes",
                lambda left, right: F.arrays_overlap(left, right),
            )
        )
        is_similar = self._is_enough(
            F.size(F.array_intersect("shared", "other_shared")).cast("long"),
            F.col("other_size"),
        )
        return set_pairs.filter(F.when(prefixes_overlap, is_similar)).select(
            "doc_id", "other_doc_id"
        )

    def _with_pivots(self, postings: DataFrame) -> DataFrame:
        """Pair each posting with its shingle's pivot, the set in which the shingle has the earliest relative position.

        The pivot is paired with every other posting of the shingle, so its own posting is dropped.
        """
        posting_cols = ["doc_id", "size", "rest"]
        pivot = F.min(F.struct(-F.col("rest") / F.col("size"), *posting_cols)).alias(
            "pivot"
        )
        pivots = postings.filter(self._may_be_smaller).groupBy("shingle").agg(pivot)
        pivots = checkpoint_to_scratch(
            _with_other_prefix(
                pivots.select("shingle", *(f"pivot.{name}" for name in posting_cols))
            ),
            "pivots",
        )
        pivot_pairs = postings.select("shingle", *posting_cols).join(pivots, "shingle")
        return pivot_pairs.filter(F.col("doc_id") != F.col("other_doc_id"))

    def _open_cells(self, postings: DataFrame) -> DataFrame:
        """Return cross-component cell pairs that may still match. A duplicate cluster collapses to a few cells."""
        cells = checkpoint_to_scratch(
            postings.groupBy("shingle", *_CELL_KEY).count(), "cells"
        )
        pairs = cells.join(
            _with_other_prefix(cells.filter(self._may_be_smaller)), "shingle"
        )
        is_larger = F.array("size", "component") > F.array(
            "other_size", "other_component"
        )
        is_cross_component = F.col("component") != F.col("other_component")
        return checkpoint_to_scratch(
            pairs.filter(is_cross_component & is_larger & self._may_link), "open-cells"
        )

    def _postings(self) -> DataFrame:
        prefix = F.posexplode(F.col("prefixes")[0]).alias("rank", "shingle")
        ranked_df = self._sets.select(
            "doc_id", "size", F.size("shared").alias("n_shared"), prefix
        )
        postings = ranked_df.select(
            "shingle",
            "doc_id",
            "size",
            (F.col("n_shared") - F.col("rank")).cast("long"),
        )
        return checkpoint_to_scratch(
            postings.toDF("shingle", "doc_id", "size", "rest"), "postings"
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair once, with the larger set first."""
        postings = self._postings()
        candidates = postings.join(
            _with_other_prefix(postings.filter(self._may_be_smaller)), "shingle"
        )
        is_larger = F.array("size", "doc_id") > F.array("other_size", "other_doc_id")
        return self._links(candidates.filter(is_larger & self._may_link))

    def roots(self) -> DataFrame:
        """Return each matched ``node`` with the ``root`` of its connected component."""
        postings = self._postings()
        max_candidates = postings.count()
        roots = postings.select(
            F.col("doc_id").alias("node"), F.col("doc_id").alias("root")
        ).filter(F.lit(False))

        for _ in range(_PIVOT_PASSES):
            pivot_pairs = checkpoint_to_scratch(
                self._with_pivots(postings), "pivot-pairs"
            )
            roots = connected_components(
                roots.union(self._links(pivot_pairs.filter(self._may_link)))
            )
            pairs_with_roots = pivot_pairs.join(
                roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
            postings = pairs_with_roots.withColumn(
                "component", F.coalesce("root", "doc_id")
            ).select("shingle", "doc_id", *_CELL_KEY)
            cell_pairs = self._open_cells(postings)
            n_candidates = cell_pairs.agg(
                F.sum(F.col("count").cast("double") * F.col("other_count"))
            ).first()[0]
            if not n_candidates:
                return roots
            postings = checkpoint_to_scratch(
                postings.join(cell_pairs, "shingle", "left_semi"), "postings"
            )
            if n_candidates <= max_candidates:
                break
        other_postings = _with_other_prefix(postings)
        candidates = cell_pairs.join(postings, ["shingle", *_CELL_KEY]).join(
            other_postings, other_postings.drop("other_doc_id").columns
        )
        return connected_components(roots.union(self._links(candidates)))


def _build_distinct_sets(
    documents: DataFrame, shingle_words: int, percent: int
) -> tuple[CorpusCounts, DataFrame]:
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    corpus_counts = CorpusCounts(get_document_texts(documents))
    sets = corpus_counts.apply(
        partial(_build_shingle_sets, width=shingle_words),
        partial(_with_prefixes, percent=percent),
        _SETS_SCHEMA,
    )
    return corpus_counts, checkpoint_to_scratch(sets, "shingle-sets")


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Find all pairs of distinct texts with a Jaccard similarity of at least ``percent``.

    Texts are compared as in ``find_similar_groups``. Returns ``doc_id`` and ``other_doc_id``, smaller id first. Exact
    duplicates are represented by their minimum id.
    """
    _, sets = _build_distinct_sets(documents, shingle_words, percent)
    id_cols = ["doc_id", "other_doc_id"]
    return (
        _SimilarityJoin(sets, percent)
        .pairs()
        .select(F.least(*id_cols), F.greatest(*id_cols))
        .toDF(*id_cols)
    )


def find_similar_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that are connected by a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and ASCII case is ignored. A text with fewer than ``shingle_words`` words forms
    one shingle. Shingles are compared by 64-bit hashes. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    minimum id in the group.

    A null text or one without words has no shingles and matches nothing, not even its exact duplicates. Input rows are
    deduplicated by ``doc_id``.
    """
    corpus_counts, sets = _build_distinct_sets(documents, shingle_words, percent)
    roots = _SimilarityJoin(sets, percent).roots().withColumnRenamed("node", "first_id")
    canonical_docs = sets.select(F.col("doc_id").alias("first_id"), "size").join(
        roots, "first_id", "left"
    )
    members = corpus_counts.copies.select("doc_id", "first_id").union(
        sets.select("doc_id", "doc_id")
    )
    component = F.when(F.col("size") > 0, F.coalesce("root", "first_id")).otherwise(
        F.col("doc_id")
    )
    grouped_df = build_lookup(canonical_docs, ["first_id"], "groups").join(
        members, "doc_id"
    )
    return grouped_df.select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id")
    )
