"""Streaming ingestion of service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thawline.operators.downloads import download_order, deduplicate_records
from thawline.operators.ordering import filter_to_matching_slices, slice_number
from thawline.series import READING_KEY, SERIES_KEY
from thawline.sinks.scratch import cached
from thawline.sinks.upsert import UpsertTable, partition_by_period
from thawline.sources import responses
from thawline.streaming.live_table import start_micro_batches


class LiveObservations:
    """Maintain an observations table in ``folder`` from responses arriving in any order, quarantining unusable ones."""

    def __init__(self, spark: SparkSession, folder: str, series_types_df: DataFrame):
        self._folder = folder
        self._kinds = series_types_df
        self._observations = UpsertTable(
            spark,
            f"{folder}/observations",
            READING_KEY,
            partition_by_period(slice_number(F.col("ts"))),
        )
        fetch_time_partition = partition_by_period(slice_number(F.col("fetched_at")))
        self._quarantine = UpsertTable(
            spark,
            f"{folder}/quarantine",
            ["fetched_at", "response_id"],
            fetch_time_partition,
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_micro_batches(
            stream_df, self.apply, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        return self._observations.read().select(
            *READING_KEY, "response_id", "raw_value", "value"
        )

    def read_quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def apply(self, batch_df: DataFrame) -> None:
        """Ingest a micro-batch of responses.

        A stored observation is only replaced by one from a later download, so replays are idempotent.
        """
        parsed_df = responses.parse_responses(
            responses.deduplicate_responses(batch_df), self._kinds
        )
        with cached(responses.drop_usable_bodies(parsed_df)) as parsed_df:
            self._quarantine.upsert(responses.filter_unusable(parsed_df))
            incoming_df = deduplicate_records(
                responses.explode_response_records(parsed_df)
            )
            if self._observations.exists():
                self._merge(incoming_df)
            else:
                self._observations.overwrite(incoming_df)

    def _merge(self, incoming_df: DataFrame) -> None:
        """Upsert new or more recently downloaded records, reading and rewriting only the affected partitions."""
        with cached(incoming_df):
            existing_df = filter_to_matching_slices(
                self._observations.read(near=incoming_df), incoming_df, SERIES_KEY
            )
            joined_df = incoming_df.join(
                existing_df.select(*READING_KEY, download_order().alias("rival")),
                READING_KEY,
                "left",
            )
            is_newer = F.col("rival").isNull() | (download_order() > F.col("rival"))
            self._observations.upsert(joined_df.filter(is_newer).drop("rival"))
