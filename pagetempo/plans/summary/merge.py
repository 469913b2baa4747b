"""Incrementally merge new and redelivered shards into the summary, with the same result as a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, timestamp_micros, unix_micros

from pagetempo.operators.parted_summary import ShardedSummary, extract_shard_reports
from pagetempo.operators.upserts import upsert
from pagetempo.schema import SUMMARY_KEY, VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import summary_table, table_by_shard
from pagetempo.sources.scratch import Workspace, new_scratch_path, get_session_workspace


class IncrementalSummary(ShardedSummary):
    """An incrementally maintained summary at `root`/summary that persists delivery and erasure state between runs.

    If `name` is given, every run refreshes the view of that name. Interrupted calls can be safely retried.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        super().__init__(
            summary_table(spark, f"{root}/summary", name=name), f"{root}/shard_groups"
        )
        self._spark = spark
        self._shard = table_by_shard(spark, root).partition_name()

    def build(self, events: DataFrame) -> None:
        """Build or rebuild the summary from the full event history, excluding previously erased visitors."""
        self.add_parts(
            extract_shard_reports(events),
            drop=self.parts.version().partitions,
            delivered={},
        )
        self.rebuild()

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Add or replace each date's shard with its latest delivery, and return the summary rows that changed.

        Deliveries no newer than the one already applied for their date are skipped without being loaded.
        """
        applied = self.parts.version().marks.get("delivered", {})
        delivered_at = unix_micros("delivered_at")
        latest_deliveries = (
            deliveries.groupBy(self._shard).agg(F.max(delivered_at)).collect()
        )
        pending = {
            shard: ts
            for shard, ts in latest_deliveries
            if shard not in applied or ts > applied[shard]
        }
        if pending:
            is_pending = concat_ws("@", self._shard, delivered_at).isin(
                [f"{shard}@{ts}" for shard, ts in pending.items()]
            )
            is_recent = col("delivered_at") >= timestamp_micros(
                lit(min(pending.values()))
            )
            reports = extract_shard_reports(deliveries.filter(is_recent & is_pending))
            self.add_parts(
                reports, drop=self.partitions_in(pending), delivered=applied | pending
            )
        return self.catch_up(get_session_workspace(self._spark))

    def erase(self, requests: DataFrame) -> list[str]:
        """Permanently erase the requesting visitors and return the retired folders that still contain their data."""
        self.erased.add(requests)
        with Workspace(self._spark) as workspace:
            to_delete = workspace.materialize(
                self.erased.among(
                    self.parts.read().select(*SUMMARY_KEY, "event_date", VISITOR)
                )
            )
            changed_rows = to_delete if self.is_current() else None
            if affected_partitions := self.parts.partitions_of(to_delete):
                upsert(
                    self.parts,
                    affected_partitions,
                    to_delete.select(VISITOR).distinct(),
                    self.parts.read(()),
                )
            self.catch_up(workspace, differing=changed_rows)
        return self.parts.retired_folders() + self.summary.retired_folders()


def summary_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary from the daily shards, merge later deliveries, and return the inserts, updates and deletes."""
    site = SiteData(spark, data_dir)
    summary = IncrementalSummary(spark, new_scratch_path(spark, "incremental"))
    summary.build(site.daily_events())
    return summary.merge(site.refresh_events())
