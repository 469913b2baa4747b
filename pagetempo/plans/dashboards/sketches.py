"""Approximate aggregates with known error bounds, using sketches whose size does not grow with traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from pagetempo.functions.metrics import to_summary_units, rating
from pagetempo.functions.numbers import is_finite, log_bucket, nearest_rank
from pagetempo.functions.times import week_start
from pagetempo.operators.events import flatten
from pagetempo.operators.joins import global_aggregate, with_thresholds
from pagetempo.operators.percentiles import window_ends
from pagetempo.schema import METRICS, VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize, new_scratch_path
from pagetempo.sources.tables import VersionedTable

# Rank error is at most 0.1% of the group size.
RANK_ACCURACY = 1000
# 2^15 registers give distinct counts a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# The error in frequent-item counts is less than 0.2% of the total.
MAX_TRACKED_ITEMS = 1500
# Limits merge fan-in: sketches from a million scan tasks are merged a thousand at a time.
SKETCH_SALT_BUCKETS = 1000
# Values in the same digest bucket differ by less than 1.1%.
DIGEST_BUCKETS_PER_DOUBLING = 64


def estimate_page_percentiles(
    measurements: DataFrame, percents: tuple[int, ...] = (50, 75, 95)
) -> DataFrame:
    """Estimate percentiles per page and metric in a single aggregation, with a rank error of at most 0.1%."""
    estimates = percentile_approx(
        "metric_value", [percent / 100 for percent in percents], RANK_ACCURACY
    )
    return (
        measurements.groupBy("page_path", "metric_name")
        .agg(count("*").alias("measurements"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{percent}": col("estimates")[index]
                for index, percent in enumerate(percents)
            }
        )
        .drop("estimates")
    )


def approx_page_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report low-cost approximate percentiles per page and metric, for dashboards that tolerate a small rank error."""
    return estimate_page_percentiles(SiteData(spark, data_dir).measurements())


def estimate_affected_visitors(
    measurements: DataFrame, thresholds: DataFrame, days: int = 7
) -> DataFrame:
    """Estimate distinct visitors, and those with a poor measurement, in each trailing window of `days` days.

    Daily HyperLogLog sketches are built once and then unioned for each window.
    """
    is_eligible = col(VISITOR).isNotNull() & col("good_max").isNotNull()
    # Hash the visitor ID because the sketch would otherwise skip empty strings.
    visitor_hash = when(is_eligible, xxhash64(VISITOR))
    daily_sketches = materialize(
        with_thresholds(measurements, thresholds, "left")
        .groupBy("day", "metric_name")
        .agg(
            count_if(is_eligible).alias("measurements"),
            hll_sketch_agg(visitor_hash, HLL_LG_CONFIG_K).alias("visitors"),
            hll_sketch_agg(
                when(rating("metric_value") == "poor", visitor_hash), HLL_LG_CONFIG_K
            ).alias("affected"),
        )
    )
    visitor_count, affected_count = (
        hll_sketch_estimate(hll_union_agg(name)) for name in ("visitors", "affected")
    )
    return (
        daily_sketches.filter(col("measurements") > 0)
        .withColumn("day", explode(window_ends("day", days)))
        .filter(col("day") <= global_aggregate(daily_sketches, F.max("day")))
        .groupBy("day", "metric_name")
        .agg(
            F.sum("measurements").alias("measurements"),
            visitor_count.alias("visitors"),
            least(visitor_count, affected_count).alias("affected_visitors"),
        )
    )


def approx_affected_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate number of distinct visitors with a poor measurement in each trailing 7-day window."""
    site = SiteData(spark, data_dir)
    return estimate_affected_visitors(site.measurements(), site.thresholds())


def digest_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, {"month": trunc("day", "month")}, ["day"])


def build_daily_digests(measurements: DataFrame) -> DataFrame:
    """Build one `digest` of the non-negative values for each day, metric and device category.

    A digest is a logarithmic histogram storing each bucket's count and minimum, with a separate bucket for zero.
    Its size depends on the range of the values. Merging digests is lossless and order-independent.
    """
    keys = ["day", "metric_name", "device_category"]
    return (
        measurements.filter(col("metric_value") >= 0)
        .groupBy(
            *keys,
            log_bucket("metric_value", DIGEST_BUCKETS_PER_DOUBLING).alias("bucket"),
        )
        .agg(count("*").alias("count"), F.min("metric_value").alias("smallest"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("bucket", "count", "smallest"))).alias(
                "digest"
            )
        )
    )


def estimate_period_percentiles(
    digests: DataFrame, percents: tuple[int, ...] = (75, 95)
) -> DataFrame:
    """Estimate weekly, monthly and all-time percentiles from daily digests, underestimating by at most 1.1%."""
    period_starts = {
        "week": week_start("day"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(kind).alias("period_kind"), start.alias("period_start"))
        for kind, start in period_starts.items()
    ]
    keys = ["period_kind", "period_start", "metric_name", "device_category"]
    merged_buckets = (
        digests.select("*", inline(array(*periods)))
        .select(*keys, inline("digest"))
        .groupBy(*keys, "bucket")
        .agg(F.sum("count").alias("count"), F.min("smallest").alias("smallest"))
    )
    period_window = Window.partitionBy(*keys)
    cumulative_counts = merged_buckets.withColumns(
        {
            "measurements": F.sum("count").over(period_window),
            "reached": F.sum("count").over(period_window.orderBy("bucket")),
        }
    )
    reaches_rank = {
        percent: col("reached") >= nearest_rank(col("measurements"), percent)
        for percent in percents
    }
    return cumulative_counts.groupBy(*keys, "measurements").agg(
        *(
            F.min(when(reaches_rank[percent], col("smallest"))).alias(f"p{percent}")
            for percent in percents
        )
    )


def digest_period_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily digests and use them to estimate weekly, monthly and all-time percentiles."""
    table = digest_table(spark, new_scratch_path(spark, "digests"))
    table.replace(build_daily_digests(SiteData(spark, data_dir).measurements()))
    return estimate_period_percentiles(table.read())


def find_frequent_bad_targets(
    events: DataFrame, thresholds: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every element with at least `min_share` of a metric's bad reports, and none below half that share.

    Each task builds a frequent-items sketch per metric, so raw selectors are never shuffled, whatever their cardinality.
    Sketches are merged by salt bucket first, so a metric's final task receives only one sketch per bucket.
    """
    flattened = flatten(
        events, "event_name", "debug_target", "metric_value", named=METRICS
    )
    reports = with_thresholds(
        flattened.withColumnRenamed("event_name", "metric_name"), thresholds
    )
    scaled_value = to_summary_units(col("metric_name"), col("metric_value"))
    bad_reports = reports.filter(
        (col("debug_target") != "")
        & is_finite("metric_value")
        & (scaled_value > col("good_max"))
    )
    sketch = call_function(
        "approx_top_k_accumulate", col("debug_target"), lit(MAX_TRACKED_ITEMS)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_ITEMS)
    )
    top_targets = call_function(
        "approx_top_k_estimate", merged_sketch, lit(round(2 / min_share))
    )
    return (
        bad_reports.withColumn("lane", spark_partition_id() % SKETCH_SALT_BUCKETS)
        .groupBy("metric_name", "lane")
        .agg(sketch.alias("sketch"), count("*").alias("reports"))
        .groupBy("metric_name")
        .agg(top_targets.alias("leaders"), F.sum("reports").alias("total_bad_reports"))
        .select(
            "metric_name",
            inline("leaders").alias("debug_target", "bad_reports"),
            "total_bad_reports",
        )
        .filter(col("bad_reports") >= 0.75 * min_share * col("total_bad_reports"))
    )


def approx_top_debug_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the page elements with the most bad reports site-wide, using approximate counts."""
    site = SiteData(spark, data_dir)
    return find_frequent_bad_targets(site.daily_events(), site.thresholds())
