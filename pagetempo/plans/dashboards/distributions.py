"""Metric value distributions and correlations between metrics."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    covar_pop,
    explode,
    floor,
    inline,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from pagetempo.functions.metrics import rating_counts
from pagetempo.functions.numbers import clamp
from pagetempo.functions.times import week_start
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup, with_thresholds
from pagetempo.operators.ordered import with_preceding_sums
from pagetempo.operators.page_loads import explode_metrics, page_loads
from pagetempo.operators.percentiles import fine_bucket, percentiles
from pagetempo.schema import METRICS, SESSION
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

HEADLINE_PERCENTILES = (50, 75, 90, 95, 99)
BUCKETS_PER_LIMIT, LAST_BUCKET = 10, 40


def compute_headline_percentiles(measurements: DataFrame) -> DataFrame:
    """Compute the measurement count, session count and five exact percentiles for each metric."""
    session_counts = measurements.groupBy("metric_name").agg(
        count_distinct(SESSION).alias("sessions")
    )
    stats = join_lookup(
        percentiles(measurements, ["metric_name"], HEADLINE_PERCENTILES),
        session_counts,
        ["metric_name"],
    )
    return stats.select(
        "metric_name",
        "measurements",
        "sessions",
        *(f"p{percent}" for percent in HEADLINE_PERCENTILES),
    )


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of each metric over the full history, for the dashboard summary."""
    return compute_headline_percentiles(SiteData(spark, data_dir).measurements())


def compute_weekly_ratings(measurements: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute rating counts and shares by week, metric and device category."""
    return (
        with_thresholds(measurements, thresholds)
        .groupBy(
            week_start("day").alias("week_start"), "metric_name", "device_category"
        )
        .agg(F.count("*").alias("measurements"), *rating_counts("metric_value"))
        .withColumns(
            {
                f"{rating}_share": col(rating) / col("measurements")
                for rating in ("good", "poor")
            }
        )
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly distribution of good, needs improvement and poor ratings by metric and device category."""
    site = SiteData(spark, data_dir)
    return compute_weekly_ratings(site.measurements(), site.thresholds())


def build_threshold_histogram(
    measurements: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Build a 41-bucket histogram per metric, with a bucket width of one tenth of its good threshold.

    Out-of-range values are clamped to the first or last bucket.
    """
    scaled_value = col("metric_value") / col("good_max") * BUCKETS_PER_LIMIT
    sparse_histograms = (
        with_thresholds(measurements, thresholds.filter(col("good_max") > 0))
        .groupBy(
            "metric_name",
            "good_max",
            floor(clamp(scaled_value, 0, LAST_BUCKET)).cast("int").alias("bucket"),
        )
        .count()
        .groupBy("metric_name", "good_max")
        .agg(
            map_from_entries(collect_list(struct("bucket", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
    )
    buckets = sparse_histograms.withColumn(
        "bucket", explode(sequence(lit(0), lit(LAST_BUCKET)))
    )
    count = zeroifnull(try_element_at("counts", col("bucket")))
    cumulative_window = Window.partitionBy("metric_name", "good_max").orderBy("bucket")
    return buckets.select(
        "metric_name",
        "bucket",
        (col("bucket") * col("good_max") / BUCKETS_PER_LIMIT).alias("lower_edge"),
        count.alias("measurements"),
        (F.sum(count).over(cumulative_window) / col("total")).alias("cumulative_share"),
    )


def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metric's histogram and cumulative shares, using buckets scaled to its good threshold."""
    site = SiteData(spark, data_dir)
    return build_threshold_histogram(site.measurements(), site.thresholds())


def compute_rank_correlations(loads: DataFrame, min_loads: int = 10) -> DataFrame:
    """Compute Spearman's correlation for each metric pair by device category, over page loads that report both."""
    loads = materialize(
        loads.select("device_category", *(metric.lower() for metric in METRICS))
    )
    ranks = materialize(_compute_pairwise_ranks(loads))
    for metric in METRICS:
        metric_ranks = ranks.filter(col("metric_name") == metric).select(
            "device_category",
            col("metric_value").alias(metric.lower()),
            *(
                col(f"among_{other}").alias(f"{metric}_among_{other}")
                for other in METRICS
                if other != metric
            ),
        )
        loads = join_lookup(
            loads, metric_ranks, ["device_category", metric.lower()], "left"
        )

    rank_pairs = [
        struct(
            lit(a).alias("metric_a"),
            lit(b).alias("metric_b"),
            col(f"{a}_among_{b}").alias("x"),
            col(f"{b}_among_{a}").alias("y"),
        )
        for a, b in combinations(sorted(METRICS), 2)
    ]
    both_have_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    return (
        filter_not_null(
            loads.select("device_category", inline(array(*rank_pairs))), "x", "y"
        )
        .groupBy("device_category", "metric_a", "metric_b")
        .agg(
            F.count("*").alias("page_loads"),
            when(both_have_variance, clamp(pearson, -1, 1)).alias("rank_correlation"),
        )
        .filter(col("page_loads") >= min_loads)
    )


def _compute_pairwise_ranks(loads: DataFrame) -> DataFrame:
    """Compute each distinct metric value's average rank (`among_<other>`) among loads that also report `<other>`."""
    keys = ["device_category", "metric_name"]
    tie_counts = (
        filter_not_null(loads.select("*", explode_metrics(METRICS)), "metric_value")
        .groupBy(*keys, "metric_value")
        .agg(*(F.count(other.lower()).alias(f"ties_{other}") for other in METRICS))
    )
    sum_columns = {f"below_{other}": f"ties_{other}" for other in METRICS}
    cumulative_counts = with_preceding_sums(
        tie_counts,
        keys,
        "metric_value",
        fine_bucket(tie_counts, "metric_value"),
        sum_columns,
    )
    return cumulative_counts.select(
        *keys,
        "metric_value",
        *(
            (col(f"below_{other}") + (col(f"ties_{other}") + 1) / 2).alias(
                f"among_{other}"
            )
            for other in METRICS
        ),
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rank correlations between metrics from the same page load, by device category."""
    return compute_rank_correlations(
        page_loads(SiteData(spark, data_dir).daily_events(), "device_category")
    )
