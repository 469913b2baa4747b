"""Resumable summary backfill that commits days in batches to limit the work lost on interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from pagetempo.operators.erased import ErasedVisitors
from pagetempo.operators.summary import extract_reports, label_counts, summarize_reports
from pagetempo.schema import SESSION, SUMMARY_SCHEMA
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import summary_table
from pagetempo.sources.scratch import new_scratch_path
from pagetempo.sources.tables import VersionedTable, partition_of

DAYS_PER_COMMIT = 14


class Backfill:
    """A single attempt to publish a summary table's missing daily partitions.

    Groups and labels depend on all `events`, so the first attempt computes all missing days at once and stages
    them in the table directory. Retries reuse the staged data without reading any events. The table version tracks
    both staged and published partitions, which keeps metadata and data consistent; files from an incomplete write
    appear in neither list. Rows without a timestamp form one additional partition.
    """

    def __init__(self, events: DataFrame, table: VersionedTable):
        self._table = table
        base = table.version()
        if not base.staged:
            summary = summarize_reports(
                ErasedVisitors(table).leave_out(extract_reports(events))
            )
            staged = table.stage(
                summary.filter(~table.partition_name().isin(base.partitions))
            )
            if staged or not table.exists():
                table.commit(base, SUMMARY_SCHEMA, add=[], staged=staged)

    def pending_days(self) -> list[str]:
        """Return the names of partitions that are staged but not yet published, oldest first."""
        return sorted(map(partition_of, self._table.version().staged))

    def rows_of(self, days: list[str]) -> DataFrame:
        return self._table.rows_in(self._staged(days))

    def publish(self, days: list[str], days_per_commit: int = DAYS_PER_COMMIT) -> None:
        for start in range(0, len(days), days_per_commit):
            base = self._table.version()
            batch = self._staged(days[start : start + days_per_commit])
            self._table.commit(
                base,
                SUMMARY_SCHEMA,
                batch,
                staged=sorted(set(base.staged).difference(batch)),
            )

    def _staged(self, days: list[str]) -> list[str]:
        return [
            folder
            for folder in self._table.version().staged
            if partition_of(folder) in days
        ]


def backfill_summary(
    events: DataFrame, table: VersionedTable, days_per_commit: int = DAYS_PER_COMMIT
) -> None:
    """Publish all missing days. Rerunning after an interruption resumes without recomputing or rewriting any day."""
    backfill = Backfill(events, table)
    backfill.publish(backfill.pending_days(), days_per_commit)


def compute_daily_control_totals(summary: DataFrame) -> DataFrame:
    """Compute control totals by day and metric to detect missing or duplicate rows between two summary builds."""
    return summary.groupBy("event_date", "metric_name").agg(
        count("*").alias("row_count"),
        count_distinct(SESSION).alias("sessions"),
        *label_counts(),
        F.max("metric_value").alias("max_value"),
    )


def summary_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a backfill interrupted mid-partition, resume it, and return the resulting control totals."""
    events = SiteData(spark, data_dir).daily_events()
    table = summary_table(spark, new_scratch_path(spark, "summary"))
    interrupted_run = Backfill(events, table)
    days = interrupted_run.pending_days()
    midpoint = len(days) // 2
    interrupted_run.publish(days[:midpoint])
    if days:
        # Partitions are written in metric order, so simulate a partial write by stopping after INP without committing.
        table.stage(
            interrupted_run.rows_of([days[midpoint]]).filter(
                col("metric_name") <= "INP"
            )
        )
    backfill_summary(events, table)
    return compute_daily_control_totals(table.read())
