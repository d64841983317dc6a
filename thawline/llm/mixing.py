"""Weighted mixing of data sources with exact word budgets.

Each source's documents are ordered by a seeded hash and sampled over one or more epochs until its budget is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.llm.arrays import SPACE
from thawline.llm.frames import (
    get_document_texts,
    build_lookup,
    deduplicate_by_key,
    aggregate_preceding_rows,
    checkpoint_to_scratch,
)

_ASCII_WHITESPACE = " \t\n\v\f\r"


def _source_key() -> Column:
    """Return a non-null key for ``source`` that sorts by code point, with the null source last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("source_key")


def count_document_words(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the number of words split on ASCII whitespace (0 for null text)."""
    size = F.regexp_count("text", F.lit(f"[^{SPACE}]+")).cast("long").alias("size")
    return checkpoint_to_scratch(
        get_document_texts(documents, "source").select("doc_id", "source", size),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code point order with nulls last."""
    sources = sizes.select("source", _source_key()).distinct()
    ranked_df = aggregate_preceding_rows(
        sources, [], ["source_key"], F.sum, F.lit(1), "rank"
    )
    weight_index = (F.coalesce("rank", F.lit(0)) % len(weight_cycle)).cast("int")
    return ranked_df.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), weight_index).alias(
            "weight"
        ),
    )


def _allocate_source_budgets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its capacity."""
    totals = sizes.groupBy(_source_key()).agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = checkpoint_to_scratch(
        totals.join(source_weights, "source_key", "left").fillna(0, "weight"), "sources"
    )

    weight = F.col("weight").cast("double")
    capacity = (F.col("source_size") * max_epochs).cast("double")
    budget_per_weight = 0.0
    while True:
        is_exhausted = capacity <= weight * budget_per_weight
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_exhausted, capacity).otherwise(0)
        )
        next_budget_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_exhausted, weight)))
        ).first()[0]
        if (
            next_budget_per_weight is None
            or next_budget_per_weight <= budget_per_weight
        ):
            return sources.select(
                "source_key",
                "source_size",
                F.least(capacity, weight * budget_per_weight).alias("target"),
            )
        budget_per_weight = next_budget_per_weight


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words or tokens to sample from each document.

    ``sizes`` has one row per ``doc_id`` with its ``source`` and its ``size`` in words or tokens; ``weights`` has
    ``source`` and ``weight``. The overall budget is ``budget_share`` times the total size, and each source is capped at
    ``max_epochs`` epochs. Returns the columns of ``sizes``, the source's ``source_size`` and ``target``, and ``taken``,
    the amount sampled including repeats. One document per source may be truncated, so that ``taken`` sums exactly to
    the rounded target. The result is deterministic given the rows and ``seed``; random key ties go to the lower id.

    A null source is treated as a regular source, and a null size as 0. Empty documents and sources without a positive
    weight are not sampled. If the budget exceeds the total capacity, each weighted source is sampled up to its cap.
    """
    sizes = sizes.select(
        "doc_id",
        "source",
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
    )
    targets = build_lookup(
        _allocate_source_budgets(sizes, weights, budget_share, max_epochs),
        ["source_key"],
        "targets",
    )
    keyed_df = sizes.select(
        "*", _source_key(), F.xxhash64("doc_id", F.lit(seed)).alias("random_key")
    )
    cumulative_df = aggregate_preceding_rows(
        keyed_df,
        ["source_key"],
        ["random_key", "doc_id"],
        F.sum,
        F.col("size"),
        "before",
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    taken_in_last_epoch = F.least(
        "size",
        F.greatest(F.lit(0), budget % epoch_size - F.coalesce("before", F.lit(0))),
    )
    taken = (
        F.call_function("div", budget, epoch_size) * F.col("size") + taken_in_last_epoch
    )
    return targets.join(cumulative_df, "doc_id").select(
        *sizes.columns, "source_size", "target", taken.alias("taken")
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate ``text`` to its first ``n_words`` words. The text must have more words than that."""
    suffix = F.element_at(
        F.split(
            F.ltrim(text, F.lit(_ASCII_WHITESPACE)),
            f"[{SPACE}]+",
            n_words.cast("int") + 1,
        ),
        -1,
    )
    return F.rtrim(
        F.left(text, F.length(text) - F.length(suffix)), F.lit(_ASCII_WHITESPACE)
    )


def build_mixed_corpus(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the corpus described by ``mix``, whose sizes are in words, with the same columns as ``documents``.

    A document appears once per epoch in which it is sampled, keeping its original id. The copy that crosses the
    source's budget is truncated to fit.
    """
    size, taken = F.col("size"), F.col("taken")
    mix_lookup = build_lookup(
        mix.filter(taken > 0).select("doc_id", size, taken), ["doc_id"], "mix"
    )
    packed_df = deduplicate_by_key(documents, "doc_id", "text").select(
        "doc_id", F.struct("*").alias("row")
    )
    copies = mix_lookup.join(packed_df, None).withColumn(
        "left", F.explode(F.sequence(taken, F.lit(1), -size))
    )
    text = F.when(
        F.col("left") < size, _truncate_to_words(F.col("row.text"), F.col("left"))
    ).otherwise(F.col("row.text"))
    return copies.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
