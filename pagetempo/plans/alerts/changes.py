"""Regression detection, change point detection and mix/rate decomposition of site performance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    get,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from pagetempo.functions.numbers import array_median
from pagetempo.functions.times import week_start
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup, global_aggregate, with_thresholds
from pagetempo.operators.percentiles import percentiles
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

PAGE_SERIES_KEY = ["page_path", "metric_name"]
COST_TOLERANCE = 1e-9


def find_regressions(
    measurements: DataFrame,
    thresholds: DataFrame,
    factor: float = 1.25,
    min_measurements: int = 5,
) -> DataFrame:
    """Return the weeks in which a page's p75 exceeds both `good_max` and `factor` times the previous week's p75."""
    with_week = filter_not_null(measurements, "page_path").withColumn(
        "week_start", week_start("day")
    )
    weekly = percentiles(with_week, [*PAGE_SERIES_KEY, "week_start"]).filter(
        col("measurements") >= min_measurements
    )
    series_window = Window.partitionBy(*PAGE_SERIES_KEY).orderBy("week_start")
    with_previous = weekly.withColumns(
        {
            f"previous_{name}": lag(name).over(series_window)
            for name in ("week_start", "measurements", "p75")
        }
    )
    p75 = col("p75")
    previous_p75 = col("previous_p75")
    return (
        with_thresholds(with_previous, thresholds)
        .filter(col("previous_week_start") == date_sub("week_start", 7))
        .filter((p75 > col("good_max")) & (p75 > factor * previous_p75))
        .select(*weekly.columns, "previous_measurements", previous_p75)
        .withColumn("p75_ratio", when(previous_p75 > 0, p75 / previous_p75))
    )


def weekly_page_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that regressed substantially week over week and now exceed the threshold."""
    site = SiteData(spark, data_dir)
    return find_regressions(site.measurements(), site.thresholds())


def find_change_points(
    measurements: DataFrame, min_days: int = 14, min_segment_days: int = 5
) -> DataFrame:
    """Find the change point that best splits each page's daily p75 series into two constant segments.

    Each segment's level is its median and the cost is the sum of absolute deviations, so isolated outliers do not
    move the split. Ties resolve to the earliest split. A series has one value per day, regardless of traffic.
    """
    series = (
        percentiles(
            filter_not_null(measurements, "page_path"), [*PAGE_SERIES_KEY, "day"]
        )
        .groupBy(*PAGE_SERIES_KEY)
        .agg(
            count("*").cast("int").alias("days"),
            sort_array(collect_list(struct("day", "p75"))).alias("points"),
        )
        .filter(col("days") >= min_days)
        .withColumn("values", col("points.p75"))
    )

    def split_values(length: Column) -> tuple[Column, Column]:
        return F.slice("values", 1, length), F.slice("values", length + 1, col("days"))

    prefix_lengths = sequence(lit(min_segment_days), col("days") - min_segment_days)
    with_costs = series.withColumn(
        "costs",
        transform(
            prefix_lengths,
            lambda length: sum(map(_sum_absolute_deviations, split_values(length))),
        ),
    )
    min_cost = array_min("costs")
    is_best = transform(
        "costs", lambda cost: cost <= min_cost + min_cost * COST_TOLERANCE
    )
    best_splits = with_costs.withColumn(
        "length", array_position(is_best, True).cast("int") + min_segment_days - 1
    )
    before, after = split_values(col("length"))
    return best_splits.select(
        *PAGE_SERIES_KEY,
        "days",
        get("points.day", col("length")).alias("change_day"),
        array_median(before).alias("level_before"),
        array_median(after).alias("level_after"),
    )


def _sum_absolute_deviations(values: Column) -> Column:
    """Sum an array's absolute deviations from its median, which is held in the accumulator so it is computed once."""
    return aggregate(
        values,
        struct(array_median(values).alias("median"), lit(0.0).alias("total")),
        lambda acc, value: acc.withField(
            "total", acc["total"] + F.abs(value - acc["median"])
        ),
        lambda acc: acc["total"],
    )


def page_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of the most pronounced level shift for each page and metric."""
    return find_change_points(SiteData(spark, data_dir).measurements())


def decompose_good_share(
    measurements: DataFrame, thresholds: DataFrame, period_days: int = 14
) -> DataFrame:
    """Decompose each metric's change in good share by segment, comparing the last `period_days` with the prior period.

    `mix_effect` comes from the change in the segment's traffic share and `rate_effect` from the change in its own good
    share. Each is weighted by the mean of the other factor, so the effects sum to the total change.
    """
    segment_key = ["metric_name", "device_category", "country"]
    daily_counts = materialize(
        with_thresholds(measurements, thresholds, "left")
        .groupBy(*segment_key, "day")
        .agg(
            count("good_max").alias("rated"),
            count_if(col("metric_value") <= col("good_max")).alias("good"),
        )
    )
    recent = daily_counts.withColumn(
        "age", datediff(global_aggregate(daily_counts, F.max("day")), "day")
    ).filter(col("age") < 2 * period_days)
    period_filters = {0: col("age") >= period_days, 1: col("age") < period_days}

    def sum_by_period(column: str, prefix: str) -> list[Column]:
        return [
            F.sum(when(in_period, col(column)).otherwise(0)).alias(f"{prefix}_{i}")
            for i, in_period in period_filters.items()
        ]

    segment_totals = recent.groupBy(*segment_key).agg(
        *sum_by_period("rated", "rated"), *sum_by_period("good", "good")
    )
    metric_totals = (
        recent.groupBy("metric_name")
        .agg(*sum_by_period("rated", "all"))
        .filter("all_0 > 0 AND all_1 > 0")
    )
    weight_0, weight_1 = (col(f"rated_{i}") / col(f"all_{i}") for i in period_filters)
    raw_rate_0, raw_rate_1 = (
        try_divide(f"good_{i}", f"rated_{i}") for i in period_filters
    )
    rate_0 = coalesce(raw_rate_0, raw_rate_1)
    rate_1 = coalesce(raw_rate_1, raw_rate_0)
    return join_lookup(segment_totals, metric_totals, ["metric_name"]).select(
        *segment_key,
        weight_0.alias("weight_0"),
        weight_1.alias("weight_1"),
        rate_0.alias("rate_0"),
        rate_1.alias("rate_1"),
        ((weight_1 - weight_0) * (rate_0 + rate_1) / 2).alias("mix_effect"),
        ((rate_1 - rate_0) * (weight_0 + weight_1) / 2).alias("rate_effect"),
    )


def traffic_mix_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the change in the share of good experiences to site performance and traffic mix."""
    site = SiteData(spark, data_dir)
    return decompose_good_share(site.measurements(), site.thresholds())
