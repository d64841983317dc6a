"""Shared micro-batch logic for streams of readings: log each batch, then recompute the affected gage-weeks."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thawline.functions.times import interval
from thawline.operators.ordering import SLICE, SLICE_DAYS, slice_number, slices_between
from thawline.operators.readings import drop_null_timestamps
from thawline.operators.skew import SkewAwareLookup
from thawline.series import READING_KEY
from thawline.sinks.scratch import cached
from thawline.sinks.upsert import UpsertTable, partition_by_bucket, partition_by_period

SITE_SLICE_KEY = ["site_no", SLICE]


def start_micro_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, at an interval such as ``5 minutes`` or else with ``availableNow``.

    Spark replays the in-flight batch on restart, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


@dataclass(frozen=True)
class View:
    """The transformations that define a live table.

    ``select`` filters the raw readings. ``summarise`` turns them into rows with ``site_no`` and ``slice_no``, each
    depending only on that gage's slice and the preceding ``looks_back`` window. ``combine``, if given, aggregates all
    summaries for a set of gages into their output rows; otherwise the summaries are the output.
    """

    select: Callable[[DataFrame], DataFrame]
    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame] | None = None
    looks_back: timedelta = timedelta(0)


class ReadingLog:
    """Append-only log of streamed rows, partitioned by period and sorted by week and gage.

    Replaying a batch only adds harmless duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark, folder, [SLICE, "site_no"], partition_by_period(F.col(SLICE))
        )

    def append(self, df: DataFrame) -> None:
        self._table.append(
            df.select(
                *READING_KEY,
                "reading_id",
                "raw_value",
                slice_number(F.col("ts")).alias(SLICE),
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(SLICE)

    def read_slices(self, site_slices: DataFrame) -> DataFrame:
        """Read the rows for the given gage and slice pairs. Slice numbers are collected to enable row group pruning."""
        weeks = site_slices.agg(F.collect_set(SLICE)).first()[0]
        df = self._table.read(near=site_slices).filter(
            F.expr(f"{SLICE} IN ({', '.join(map(str, weeks))})")
        )
        return (
            SkewAwareLookup(site_slices, SITE_SLICE_KEY)
            .join(df, spread_by=None, how="left_semi")
            .drop(SLICE)
        )


class LiveTable:
    """A materialized view of raw readings, stored in ``folder`` with its log and streaming checkpoint."""

    def __init__(self, spark: SparkSession, folder: str, view: View):
        self._folder = folder
        self._view = view
        self._log = ReadingLog(spark, f"{folder}/log")
        # Summaries that feed ``combine`` are read by gage; the others are only replaced, mostly in recent weeks.
        partition_spec = (
            partition_by_bucket("site_no")
            if view.combine
            else partition_by_period(F.col(SLICE))
        )
        self._summaries = UpsertTable(
            spark, f"{folder}/by_week", SITE_SLICE_KEY, partition_spec
        )
        self._combined = UpsertTable(spark, f"{folder}/by_gage", ["site_no"])

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_micro_batches(
            self._view.select(drop_null_timestamps(stream)),
            self.apply,
            self._folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return (
            self._combined.read()
            if self._view.combine
            else self._summaries.read().drop(SLICE)
        )

    def apply(self, batch: DataFrame) -> None:
        """Process a batch of filtered, timestamped rows. Idempotent, since results are recomputed from the log."""
        self._log.append(batch)
        if not (self._combined if self._view.combine else self._summaries).exists():
            self._build()
            return
        ts = F.col("ts")
        site_slices = batch.select(
            "site_no",
            slices_between(ts, ts + interval(self._view.looks_back)).alias(SLICE),
        )
        with cached(site_slices.distinct()) as affected:
            if not affected.isEmpty():
                self._update(affected)

    def _build(self) -> None:
        self._summaries.overwrite(self._view.summarise(self._log.read()))
        if self._view.combine:
            self._combined.overwrite(self._view.combine(self._summaries.read()))

    def _update(self, affected: DataFrame) -> None:
        lookback_slices = math.ceil(self._view.looks_back / timedelta(days=SLICE_DAYS))
        required = affected.withColumn(
            SLICE, F.explode(F.sequence(F.col(SLICE) - lookback_slices, SLICE))
        ).distinct()
        summaries = self._view.summarise(
            self._log.read_slices(required if lookback_slices else affected)
        )
        self._summaries.upsert(
            summaries.join(affected, SITE_SLICE_KEY, "left_semi"), cleared=affected
        )
        if self._view.combine:
            sites = affected.select("site_no").distinct()
            summaries = self._summaries.read(near=sites).join(
                sites, "site_no", "left_semi"
            )
            self._combined.upsert(self._view.combine(summaries), cleared=sites)
