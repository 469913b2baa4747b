"""Dashboard queries against the stored summary table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetempo.plans.summary.rebuild import publish_summary
from pagetempo.schema import SUMMARY_SCHEMA
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import list_day_partitions, summary_table
from pagetempo.sources.scratch import new_scratch_path
from pagetempo.sources.tables import VersionedTable


def read_slice(
    table: VersionedTable, metric: str, start_date: date, end_date: date
) -> DataFrame:
    """Read one metric's rows for an inclusive UTC date range.

    Partitions outside the range are pruned. Files are sorted by metric, so Parquet statistics let the scan skip
    other metrics. Raises ValueError if the table schema does not match the summary schema that dashboards expect.
    """
    df = table.read(
        {
            name
            for day, name in list_day_partitions(table).items()
            if start_date <= day <= end_date
        }
    )
    actual = df.schema.simpleString()
    expected = SUMMARY_SCHEMA.simpleString()
    if actual != expected:
        raise ValueError(
            f"{table.root} is not a summary table: it has {actual} instead of {expected}"
        )
    return df.filter(col("metric_name") == metric)


def read_latest(table: VersionedTable, metric: str, days: int) -> DataFrame:
    """Read one metric's rows for the last `days` days, ending on the table's latest date."""
    end_date = max(list_day_partitions(table), default=date.max)
    return read_slice(table, metric, end_date - timedelta(days=days - 1), end_date)


def summary_dashboard_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary and run the default dashboard query: LCP over the last 28 days."""
    summary_path = new_scratch_path(spark, "summary")
    publish_summary(SiteData(spark, data_dir).daily_events(), summary_path)
    return read_latest(summary_table(spark, summary_path), "LCP", days=28)
