"""Site performance by audience segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    rank,
    struct,
    when,
    zeroifnull,
)

from pagetempo.operators.joins import join_lookup, global_aggregate, with_thresholds
from pagetempo.operators.page_loads import page_loads
from pagetempo.operators.percentiles import percentiles, value_counts
from pagetempo.operators.subtotals import (
    expand_grouping_sets,
    cube_grouping_sets,
    rollup_grouping_sets,
)
from pagetempo.schema import CORE_METRICS, SESSION, VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize


def cube_audiences(measurements: DataFrame) -> DataFrame:
    """Cube session counts and p75 by user type, engagement and device. `level` identifies the eight grouping sets."""
    dimensions = ["user_type", "session_engagement", "device_category"]
    base_keys = ["metric_name", *dimensions]
    keys = ["metric_name", "level", *dimensions]
    grouping_sets = cube_grouping_sets(dimensions)
    base_df = materialize(measurements.select(*base_keys, SESSION, "metric_value"))
    p75_stats = percentiles(
        expand_grouping_sets(value_counts(base_df, base_keys), "level", grouping_sets),
        keys,
        weighted=True,
    )
    # A session has one user type and one engagement label, so session counts are additive across those dimensions.
    # Only the device dimension needs a distinct count.
    counts_by_label = (
        expand_grouping_sets(
            base_df.drop("metric_value"), "all_devices", {0: ["device_category"], 1: []}
        )
        .groupBy(*base_keys, "all_devices")
        .agg(count_distinct(SESSION).alias("sessions"))
    )
    session_counts = (
        expand_grouping_sets(counts_by_label, "level", grouping_sets)
        .filter(col("level").bitwiseAND(1) == col("all_devices"))
        .groupBy(*keys)
        .agg(F.sum("sessions").alias("sessions"))
    )
    return join_lookup(p75_stats, session_counts, keys).select(
        *keys, "measurements", "sessions", "p75"
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report performance for every combination of user type (new or returning), session engagement and device."""
    return cube_audiences(
        SiteData(spark, data_dir).labelled_measurements("device_category")
    )


def roll_up_traffic_sources(
    measurements: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Compute visitor counts, p75 and good share for all traffic (depth 0), then by medium, source and campaign."""
    hierarchy = ["traffic_medium", "traffic_source", "traffic_name"]
    base_keys = ["metric_name", *hierarchy]
    keys = ["metric_name", "depth", *hierarchy]
    grouping_sets = rollup_grouping_sets(hierarchy)
    base_df = materialize(
        with_thresholds(measurements, thresholds).select(
            *base_keys, "good_max", VISITOR, "metric_value"
        )
    )
    p75_stats = percentiles(
        expand_grouping_sets(
            value_counts(base_df, [*base_keys, "good_max"]), "depth", grouping_sets
        ),
        [*keys, "good_max"],
        weighted=True,
        count_where={"good": col("metric_value") <= col("good_max")},
    )
    visitor_counts = (
        expand_grouping_sets(
            base_df.select(*base_keys, VISITOR).distinct(), "depth", grouping_sets
        )
        .groupBy(*keys)
        .agg(count_distinct(VISITOR).alias("visitors"))
    )
    good_share = (col("good") / col("measurements")).alias("good_share")
    return join_lookup(p75_stats, visitor_counts, keys).select(
        *keys, "measurements", "visitors", "p75", good_share
    )


def traffic_source_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site performance by traffic medium, drilling down to source and campaign."""
    site = SiteData(spark, data_dir)
    return roll_up_traffic_sources(site.measurements(), site.thresholds())


def rank_countries(measurements: DataFrame, min_measurements: int = 10) -> DataFrame:
    """Rank countries from slowest to fastest per metric and operating system, and add the p75 across all countries."""
    keys = ["metric_name", "device_os"]
    expanded_counts = expand_grouping_sets(
        value_counts(measurements, [*keys, "country"]),
        "is_total",
        {False: ["country"], True: []},
    )
    p75_stats = percentiles(
        expanded_counts, [*keys, "country", "is_total"], weighted=True
    )
    metric_os_window = Window.partitionBy(
        *keys
    )  # Each partition has only one row per country, plus the total.
    return (
        p75_stats.filter(col("measurements") >= min_measurements)
        .withColumn(
            "overall_p75",
            F.max(when(col("is_total"), col("p75"))).over(metric_os_window),
        )
        .filter(~col("is_total"))
        .withColumn("slowness_rank", rank().over(metric_os_window.orderBy(desc("p75"))))
        .drop("is_total")
    )


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by descending p75 for each metric and operating system."""
    return rank_countries(SiteData(spark, data_dir).measurements())


def compute_pass_rates(loads: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute the share of page loads rated good on every reported core metric, by device and connection type.

    `only_lcp`, `only_cls` and `only_inp` count the loads that fail only that metric and would pass if it were fixed.
    """
    dimensions = ["device_category", "connection_type"]
    metric_columns = [metric.lower() for metric in CORE_METRICS]
    threshold_exprs = [
        F.max(when(col("metric_name") == name.upper(), col("good_max"))).alias(name)
        for name in metric_columns
    ]
    failure_flags = loads.withColumn(
        "limits", global_aggregate(thresholds, struct(*threshold_exprs))
    ).withColumns(
        {name: (col(name) > col("limits")[name]).cast("int") for name in metric_columns}
    )
    failure_count = sum(map(zeroifnull, metric_columns))
    return (
        failure_flags.filter(coalesce(*metric_columns).isNotNull())
        .groupBy(*dimensions)
        .agg(
            count("*").alias("page_loads"),
            (count_if(failure_count == 0) / count("*")).alias("pass_rate"),
            *(
                count_if((failure_count == 1) & (col(name) == 1)).alias(f"only_{name}")
                for name in metric_columns
            ),
        )
    )


def core_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of page loads that pass all core metrics, with a breakdown of single-metric failures."""
    site = SiteData(spark, data_dir)
    return compute_pass_rates(
        page_loads(site.daily_events(), "device_category", "connection_type"),
        site.thresholds(),
    )
