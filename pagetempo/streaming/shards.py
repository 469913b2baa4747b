"""Streaming ingestion of nested events into sharded tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    pandas_udf,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from pagetempo.functions.numbers import money_sum
from pagetempo.operators.events import flatten
from pagetempo.operators.joins import join_lookup
from pagetempo.schema import DELIVERY_SCHEMA, EVENT_SCHEMA, SUMMARY_EVENT_NAMES, VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import table_by_shard
from pagetempo.sources.scratch import Workspace, new_scratch_path
from pagetempo.streaming.jobs import LiveJob, IncrementalStreamingJob

DELIVERY_KEY = ["event_date", "delivered_at"]


class LatestShards(LiveJob):
    """Stores the latest delivery for each date in `shards`, and the row count of every delivery in `receipts`.

    Deliveries may span batches and arrive out of order. Parts of the latest delivery are appended, never rewritten.
    """

    schema = DELIVERY_SCHEMA
    arrival_column = "delivered_at"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.shards = table_by_shard(spark, f"{root}/shards")
        self.receipts = table_by_shard(spark, f"{root}/receipts")

    def sink(self, events: DataFrame) -> DataStreamWriter:
        return events.writeStream.foreachBatch(self._file_deliveries)

    def _file_deliveries(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the rows of each date's latest delivery. Receipts are written last, so a replay gives the same result."""
        with Workspace(self.spark) as workspace:
            new_receipts = workspace.materialize(
                batch_df.groupBy(*DELIVERY_KEY).count()
            )
            stored_receipts = self.receipts.read(
                self.receipts.stored_partitions_of(new_receipts), like=new_receipts
            )
            latest_deliveries = (
                stored_receipts.unionByName(new_receipts)
                .groupBy("event_date")
                .agg(F.max("delivered_at").alias("delivered_at"))
            )
            superseded = self.shards.stored_partitions_of(
                join_lookup(latest_deliveries, stored_receipts, DELIVERY_KEY, "anti")
            )
            latest_events = join_lookup(
                batch_df, latest_deliveries, DELIVERY_KEY, "semi"
            ).select(*EVENT_SCHEMA.names)
            self.shards.without_shuffle().append(
                latest_events, drop=superseded, batch_id=batch_id
            )
            self.receipts.append(new_receipts, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Summarize the stored and superseded events for each date."""
        receipts = self.receipts.read().groupBy("event_date")
        delivery_stats = receipts.agg(
            F.max("delivered_at").alias("delivered_at"),
            count_distinct("delivered_at").alias("deliveries"),
            F.sum("count").alias("received"),
        )
        shards = self.shards.read().groupBy("event_date")
        shard_stats = shards.agg(
            count("*").alias("events"),
            count_if(col("event_name").isin(*SUMMARY_EVENT_NAMES)).alias("kept_events"),
            money_sum("ecommerce.purchase_revenue").alias("revenue"),
        )
        superseded = col("received") - col("events")
        return (
            delivery_stats.join(shard_stats, "event_date")
            .withColumn("superseded_events", superseded)
            .drop("received")
        )


def stream_shard_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries, keeping only the latest for each date, and return per-date statistics."""
    return LatestShards(spark, new_scratch_path(spark, "live")).replay(
        SiteData(spark, data_dir).refresh_events()
    )


class EventDeduplicator(IncrementalStreamingJob):
    """Appends each event to a sharded table exactly once, no matter how often or how late it is redelivered.

    The state holds a 32-byte fingerprint instead of the event. Spark does no map-side deduplication before shuffling
    to the state store, so each input task first drops duplicates within its Arrow batches. That step is stateless and
    reduces a heavily duplicated event to one row in thousands.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._store = table_by_shard(spark, f"{root}/events")

    def updates(self, events: DataFrame) -> DataFrame:
        is_first = pandas_udf(
            lambda fingerprints: ~fingerprints.duplicated(), "boolean"
        ).asNondeterministic()
        locally_deduplicated = events.withColumn("fingerprint", _fingerprint()).where(
            is_first("fingerprint")
        )
        return locally_deduplicated.dropDuplicates(["fingerprint"]).select(
            *EVENT_SCHEMA.names
        )

    def apply(self, updates: DataFrame, batch_id: int, workspace: Workspace) -> None:
        self._store.append(updates, batch_id=batch_id)

    def events(self) -> DataFrame:
        return self._store.read()

    def result(self) -> DataFrame:
        event_cols = (
            "event_date",
            "event_timestamp",
            "event_name",
            VISITOR,
            "batch_page_id",
        )
        return flatten(self.events(), *event_cols, "metric_id", "metric_value")


def _fingerprint() -> Column:
    """Return the SHA-256 of the event as JSON, which distinguishes null from empty. Adding 0.0 normalizes -0.0 to 0.0."""

    def normalize_zeros(record: Column, struct_name: str, *fields: str) -> Column:
        for field in fields:
            record = record.withField(
                f"{struct_name}.{field}", record[struct_name][field] + 0.0
            )
        return record

    params = transform(
        "event_params",
        lambda param: normalize_zeros(param, "value", "float_value", "double_value"),
    )
    event = normalize_zeros(
        struct(*EVENT_SCHEMA.names), "ecommerce", "purchase_revenue"
    )
    return unhex(
        sha2(
            to_json(
                event.withField("event_params", params), {"ignoreNullFields": "true"}
            ),
            256,
        )
    )


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streaming export into a table and return the main fields of each stored event."""
    return EventDeduplicator(spark, new_scratch_path(spark, "live")).replay(
        SiteData(spark, data_dir).intraday_events()
    )
