"""Alerts for metrics that exceed the site's configured thresholds."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    format_string,
    lag,
    min_by,
    row_number,
    struct,
    when,
)

from pagetempo.operators.joins import join_lookup, global_aggregate, with_thresholds
from pagetempo.operators.percentiles import (
    percentiles,
    rolling_percentile,
    value_counts,
)
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import table_by_metric
from pagetempo.sources.scratch import materialize, new_scratch_path
from pagetempo.sources.tables import VersionedTable

CHECK_WINDOW_DAYS = 7
CHECK_KEY = ["run_date", "metric_name"]


def run_daily_checks(
    measurements: DataFrame, thresholds: DataFrame, window_days: int = CHECK_WINDOW_DAYS
) -> DataFrame:
    """Check each metric per run date, setting `alert` if the p75 of the preceding `window_days` exceeds `good_max`."""
    counts = materialize(value_counts(measurements, ["metric_name", "day"]))
    rolling_p75 = rolling_percentile(counts, ["metric_name"], window_days)
    checks = with_thresholds(rolling_p75, thresholds).select(
        date_add("day", 1).alias("run_date"),
        "metric_name",
        "measurements",
        "p75",
        "good_max",
        (col("p75") > col("good_max")).alias("alert"),
    )
    alert_date = when(col("alert"), col("run_date"))
    previous_alert_date = lag(alert_date).over(
        Window.partitionBy("metric_name").orderBy("run_date")
    )
    checks = checks.withColumn(
        "newly_raised",
        col("alert") & ~previous_alert_date.eqNullSafe(date_sub("run_date", 1)),
    )
    return checks.filter(
        col("run_date") <= date_add(global_aggregate(counts, F.max("day")), 1)
    )


def write_alerts_to_outbox(checks: DataFrame, outbox: VersionedTable) -> None:
    """Append alerts to the outbox, skipping any whose run date and metric are already recorded."""
    template = "%s: the 75th percentile is %.4g, above the limit of %.4g"
    records = checks.filter("alert").withColumn(
        "message", format_string(template, "metric_name", "p75", "good_max")
    )
    outbox.append(
        join_lookup(
            records, outbox.read(like=records).select(*CHECK_KEY), CHECK_KEY, "anti"
        )
    )


def check_and_notify(
    measurements: DataFrame,
    thresholds: DataFrame,
    outbox: VersionedTable,
    since: date | None = None,
) -> DataFrame:
    """Run the daily checks, write their alerts to the outbox, and return the check results.

    If `since` is given, only run dates on or after it are checked, and a stored summary's older days are skipped.
    """
    if since:
        # Read one extra day, because `newly_raised` depends on the previous day's check.
        lookback_start = datetime.combine(
            since - timedelta(days=CHECK_WINDOW_DAYS + 1), time(), UTC
        )
        measurements = measurements.filter(col("event_timestamp") >= lookback_start)
    checks = run_daily_checks(measurements, thresholds)
    checks = materialize(checks.filter(col("run_date") >= since) if since else checks)
    write_alerts_to_outbox(checks, outbox)
    return checks


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily alert check, flagging metrics whose rolling 75th percentile exceeds the site's threshold."""
    site = SiteData(spark, data_dir)
    outbox = table_by_metric(spark, new_scratch_path(spark, "notifications"))
    return check_and_notify(site.measurements(), site.thresholds(), outbox)


def find_breach_episodes(measurements: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which the p75 for a metric and device category exceeded `good_max`."""
    series_key = ["metric_name", "device_category"]
    daily_p75 = materialize(percentiles(measurements, [*series_key, "day"]))
    breaches = with_thresholds(daily_p75, thresholds).filter(
        col("p75") > col("good_max")
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the episode.
    episode_id = date_sub(
        "day", row_number().over(Window.partitionBy(*series_key).orderBy("day"))
    )
    return (
        breaches.withColumn("run", episode_id)
        .groupBy(*series_key, "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            count("*").cast("int").alias("days"),
            F.sum("measurements").alias("measurements"),
            F.max("p75").alias("worst_p75"),
            min_by("day", struct(-col("p75"), "day")).alias("worst_day"),
        )
        .drop("run")
        .withColumn(
            "ongoing", col("end_day") == global_aggregate(daily_p75, F.max("day"))
        )
    )


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive daily threshold breaches into episodes with a start, end and worst day."""
    site = SiteData(spark, data_dir)
    return find_breach_episodes(site.measurements(), site.thresholds())
