"""Segment mining for page and audience combinations with a high share of poor experiences."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, grouping

from pagetempo.functions.metrics import rating
from pagetempo.operators.joins import with_thresholds
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

ATTRIBUTES = ["country", "device_category", "device_os", "traffic_medium", "page_path"]
MAX_ATTRIBUTES = 3
MIN_MEASUREMENTS = 20
# Minimum support: a segment must contain at least 1 / MIN_SUPPORT_DIVISOR of its metric's measurements.
MIN_SUPPORT_DIVISOR = 200
MIN_LIFT = 2


def mine_slow_segments(measurements: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Find segments of one to three attributes with minimum support and at least twice their metric's poor share.

    A segment's support never exceeds its page's, so pages below minimum support are set to null before the 25
    grouping sets are expanded. This leaves at most 200 pages per metric without losing any qualifying segment.
    """
    base_counts = materialize(
        with_thresholds(measurements, thresholds)
        .groupBy("metric_name", *ATTRIBUTES)
        .agg(
            F.count("*").alias("measurements"),
            count_if(rating("metric_value") == "poor").alias("poor"),
        )
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("measurements", "poor")]
    metric_totals = broadcast(
        base_counts.groupBy("metric_name")
        .agg(*sum_aggs)
        .toDF("metric_name", "total", "total_poor")
    )
    count = col("measurements")
    poor_count = col("poor")
    has_min_support = (count >= MIN_MEASUREMENTS) & (
        count * MIN_SUPPORT_DIVISOR >= col("total")
    )

    page_counts = (
        base_counts.groupBy("metric_name", "page_path")
        .agg(*sum_aggs)
        .join(metric_totals, "metric_name")
    )
    frequent_pages = page_counts.filter(has_min_support).select(
        "metric_name", "page_path", col("page_path").alias("large_page")
    )
    pruned_counts = (
        base_counts.join(
            broadcast(frequent_pages), ["metric_name", "page_path"], "left"
        )
        .withColumn("page_path", col("large_page"))
        .groupBy("metric_name", *ATTRIBUTES)
        .agg(*sum_aggs)
    )
    grouping_sets = [
        ["metric_name", *subset]
        for n in range(MAX_ATTRIBUTES)
        for subset in combinations(ATTRIBUTES, n + 1)
    ]
    attribute_count = sum(1 - grouping(name).cast("int") for name in ATTRIBUTES)
    segments = pruned_counts.groupingSets(
        grouping_sets, "metric_name", *ATTRIBUTES
    ).agg(attribute_count.alias("attributes"), *sum_aggs)
    has_no_null_keys = col("attributes") == sum(
        col(name).isNotNull().cast("int") for name in ATTRIBUTES
    )
    is_slow = (poor_count > 0) & (
        _exact_product(poor_count, col("total"))
        >= _exact_product(count * MIN_LIFT, col("total_poor"))
    )
    return (
        segments.filter(has_no_null_keys)
        .join(metric_totals, "metric_name")
        .filter(has_min_support & is_slow)
        .select(
            *segments.columns,
            (poor_count / count / (col("total_poor") / col("total"))).alias("lift")
        )
    )


def _exact_product(a: Column, b: Column) -> Column:
    """Multiply two counts as decimals, since the exact product can overflow 64 bits."""
    return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")


def slow_segment_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page and audience segments whose share of poor experiences is well above the site average."""
    site = SiteData(spark, data_dir)
    return mine_slow_segments(site.measurements(), site.thresholds())
