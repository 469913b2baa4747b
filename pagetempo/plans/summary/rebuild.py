"""Full rebuilds of the summary table.

Sessions and metric ids span shards, so a rebuild always reads the full history. The table is replaced
atomically: a failed run leaves the previous version readable and is safe to retry. Visitors erased from the
previous version are also excluded from the new one.
"""

from pyspark.sql import DataFrame, SparkSession

from pagetempo.operators.erased import ErasedVisitors
from pagetempo.operators.shards import get_latest_deliveries, union_with_fallback_shards
from pagetempo.operators.summary import extract_reports, write_summary
from pagetempo.operators.validation import strict_reports
from pagetempo.site_data import SiteData
from pagetempo.sources.export import read_shards
from pagetempo.sources.layouts import summary_table
from pagetempo.sources.scratch import new_scratch_path


def publish_reports(reports: DataFrame, target: str) -> DataFrame:
    """Overwrite the table at `target` with the summary of `extract_reports` output and return its contents."""
    table = summary_table(reports.sparkSession, target)
    write_summary(table, ErasedVisitors(table).leave_out(reports))
    return table.read()


def publish_summary(events: DataFrame, target: str, strict: bool = False) -> DataFrame:
    """Overwrite the table at `target` with the summary of `events` and return its contents.

    By default, a duplicated event parameter uses its first entry, and malformed engagement text is read as null.
    With `strict`, either case raises InvalidEventError.
    """
    if not strict:
        return publish_reports(extract_reports(events), target)
    with strict_reports(events) as reports:
        return publish_reports(reports, target)


def rebuild_summary(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Run the daily job: publish the summary of all shards matching the path or glob pattern `source`."""
    return publish_summary(read_shards(spark, source), target, strict)


def web_vitals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard summary table from all daily shards, with one row per session and metric id."""
    return rebuild_summary(
        spark,
        SiteData(spark, data_dir).path("daily_events"),
        new_scratch_path(spark, "summary"),
    )


def summary_all_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily and intraday shards together. Revenue is double-counted for events present in both."""
    pattern = SiteData(spark, data_dir).path("{daily,intraday}_events")
    return rebuild_summary(spark, pattern, new_scratch_path(spark, "summary"))


def summary_with_fresh_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an up-to-date summary, falling back to intraday shards for dates that have no daily shard yet."""
    site = SiteData(spark, data_dir)
    return publish_summary(
        union_with_fallback_shards(site.daily_events(), site.intraday_events()),
        new_scratch_path(spark, "summary"),
    )


def summary_scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary after two daily runs, the second of which includes new and redelivered shards."""
    site = SiteData(spark, data_dir)
    target = new_scratch_path(spark, "summary")
    publish_summary(site.daily_events(), target)
    return publish_summary(
        union_with_fallback_shards(
            get_latest_deliveries(site.refresh_events()), site.daily_events()
        ),
        target,
    )
