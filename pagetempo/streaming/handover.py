"""A live summary that replaces streamed data with daily export shards as they arrive."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagetempo.operators.parted_summary import ShardedSummary, extract_shard_reports
from pagetempo.operators.shards import filter_by_shard_dates
from pagetempo.operators.upserts import append_changes, rewrite_changed_days
from pagetempo.schema import SUMMARY_KEY
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import summary_table, table_by_shard
from pagetempo.sources.scratch import Workspace, new_scratch_path
from pagetempo.sources.tables import VersionedTable, partition_of
from pagetempo.streaming.jobs import MAX_BATCH_BYTES, IncrementalStreamingJob


class SummaryHandover(IncrementalStreamingJob):
    """Maintains `summary` from the shards in `daily_table`, plus the streamed events of all other dates.

    The only state is the partial aggregates, partitioned by shard date. One commit replaces them with a daily shard's
    aggregates and marks the date as retired, so streamed state covers only pending dates and late events for retired
    dates are dropped. A second commit publishes the change to readers. A row is `live` if it includes streamed events.
    """

    def __init__(self, spark: SparkSession, root: str, daily_table: VersionedTable):
        super().__init__(spark, root)
        self.summary = summary_table(spark, f"{root}/summary", key=SUMMARY_KEY)
        self._daily = daily_table
        self._stored = ShardedSummary(
            self.summary, f"{root}/shard_groups", flags=["live"]
        )
        self.parts = self._stored.parts

    def updates(self, events: DataFrame) -> DataFrame:
        return extract_shard_reports(events)

    def apply(self, updates: DataFrame, batch_id: int, workspace: Workspace) -> None:
        self.hand_over()
        pending_reports = updates.filter(
            ~self._daily.partition_name().isin(list(self._retired()))
        )
        self._stored.add_parts(
            pending_reports.withColumn("live", lit(True)), batch_id=batch_id
        )
        self._show(append_changes)

    def catch_up(self, input_dir: str, batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Load daily shards even if no events have arrived, then process any new files."""
        self.hand_over()
        super().catch_up(input_dir, batch_bytes)

    def hand_over(self) -> None:
        """Load new or redelivered shards from the daily table, replacing the existing aggregates for their dates."""
        folders_by_shard = defaultdict(list)
        retired = self._retired()
        for folder in self._daily.version().folders:
            folders_by_shard[partition_of(folder)].append(folder)
        if changed_shards := {
            shard: folders
            for shard, folders in folders_by_shard.items()
            if folders != retired.get(shard)
        }:
            events = self._daily.rows_in(
                folder for folders in changed_shards.values() for folder in folders
            )
            reports = extract_shard_reports(events).withColumn("live", lit(False))
            self._stored.add_parts(
                reports,
                drop=self._stored.partitions_in(changed_shards),
                retired=retired | changed_shards,
            )
        if self.parts.exists():
            self._show(rewrite_changed_days)

    def result(self) -> DataFrame:
        return self.summary.read()

    def _retired(self) -> dict[str, list[str]]:
        return self.parts.version().marks.get("retired", {})

    def _show(self, apply_changes) -> None:
        if self.summary.exists():
            with Workspace(self.spark) as workspace:
                self._stored.catch_up(workspace, apply_changes)
        else:
            self._stored.rebuild()


def stream_summary_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the streaming export, switch overlapping dates to daily shards mid-stream, and return the summary."""
    site = SiteData(spark, data_dir)
    root = new_scratch_path(spark, "live")
    daily_events = site.daily_events()
    intraday_events = site.intraday_events()
    daily_table = table_by_shard(spark, f"{root}/daily").without_shuffle()
    daily_table.append(
        filter_by_shard_dates(daily_events, intraday_events, present=False)
    )
    job = SummaryHandover(spark, root, daily_table)
    for run in job.replay_runs(intraday_events):
        if run == 1:
            daily_table.append(filter_by_shard_dates(daily_events, intraday_events))
            job.hand_over()
    return job.result()
