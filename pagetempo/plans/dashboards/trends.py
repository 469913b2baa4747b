"""Daily, rolling and hour-of-week trends in the 75th percentile."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    try_divide,
    weekday,
    when,
)

from pagetempo.functions.times import HOUR, date_at_offset, time_slot
from pagetempo.operators.joins import join_lookup, global_aggregate
from pagetempo.operators.percentiles import (
    percentiles,
    rolling_percentile,
    value_counts,
    window_ends,
)
from pagetempo.operators.subtotals import expand_grouping_sets
from pagetempo.schema import SITE_UTC_OFFSET_HOURS
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize


def compute_daily_trend(measurements: DataFrame) -> DataFrame:
    """Compute each metric's p75 for every calendar day in the history and compare it with seven days earlier."""
    daily_p75 = materialize(percentiles(measurements, ["day", "metric_name"]))
    date_range = global_aggregate(daily_p75, sequence(F.min("day"), F.max("day")))
    metrics = daily_p75.select("metric_name").distinct().withColumn("days", date_range)
    date_spine = metrics.select(explode("days").alias("day"), "metric_name")
    return (
        join_lookup(date_spine, daily_p75, ["day", "metric_name"], "left")
        .fillna({"measurements": 0})
        .withColumn(
            "p75_week_before",
            lag("p75", 7).over(Window.partitionBy("metric_name").orderBy("day")),
        )
        .withColumn("p75_change", col("p75") - col("p75_week_before"))
    )


def daily_p75_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metric's daily p75 and week-over-week change, including days with no data."""
    return compute_daily_trend(SiteData(spark, data_dir).measurements())


def compute_rolling_trend(measurements: DataFrame, days: int) -> DataFrame:
    """Compute the p75 of all values in the `days`-day window ending on each day, by metric and device category."""
    keys = ["metric_name", "device_category"]
    counts = materialize(value_counts(measurements, [*keys, "day"]))
    days_with_data = (
        counts.select(*keys, "day")
        .distinct()
        .withColumn("day", explode(window_ends("day", days)))
        .filter(col("day") <= global_aggregate(counts, F.max("day")))
        .groupBy(*keys, "day")
        .agg(count("*").alias("days_with_data"))
    )
    rolling_p75 = join_lookup(
        rolling_percentile(counts, keys, days), days_with_data, [*keys, "day"]
    )
    return rolling_p75.select("day", *keys, "measurements", "days_with_data", "p75")


def rolling_28_day_p75(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trailing 28-day p75 for each day, by metric and device category."""
    return compute_rolling_trend(SiteData(spark, data_dir).measurements(), days=28)


def compute_hour_of_week_profile(
    measurements: DataFrame, utc_offset_hours: int = SITE_UTC_OFFSET_HOURS
) -> DataFrame:
    """Compute the p75 by site-local weekday (Monday = 1) and hour, and its ratio to the metric's overall p75."""
    time_columns = {
        "weekday": weekday(date_at_offset("event_timestamp", utc_offset_hours)) + 1,
        "hour_of_day": pmod(
            time_slot("event_timestamp", HOUR, utc_offset_hours), lit(24)
        ).cast("int"),
    }
    counts = value_counts(
        measurements.withColumns(time_columns), ["metric_name", *time_columns]
    )
    expanded_counts = expand_grouping_sets(
        counts, "is_total", {False: list(time_columns), True: []}
    )
    p75_stats = percentiles(
        expanded_counts, ["metric_name", *time_columns, "is_total"], weighted=True
    )
    overall_p75 = F.max(when(col("is_total"), col("p75"))).over(
        Window.partitionBy("metric_name")
    )
    return (
        p75_stats.withColumn("p75_ratio", try_divide("p75", overall_p75))
        .filter(~col("is_total"))
        .drop("is_total")
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metric's p75 by site-local hour of week, to separate peak-load slowdowns from constant slowness."""
    return compute_hour_of_week_profile(SiteData(spark, data_dir).measurements())
