"""Data quality checks on the events sent by the site's analytics tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    posexplode,
    struct,
    when,
)

from pagetempo.functions.numbers import is_finite
from pagetempo.functions.times import date_at_offset, week_start
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.page_loads import page_loads
from pagetempo.operators.percentiles import percentiles
from pagetempo.schema import METRICS, SESSION, SUMMARY_KEY
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

VALUE_TYPES = ("string", "int", "float", "double")
DELTA_TOLERANCE = 0.00005


def catalog_params(events: DataFrame) -> DataFrame:
    """Return occurrence counts, value type counts and the shard range for each event name and parameter key."""
    entries = events.select(
        "event_date",
        "event_name",
        "event_params",
        col("event_params.key").alias("keys"),
    )
    entries = entries.select("*", posexplode("event_params").alias("index", "entry"))
    # Count each event at the key's first occurrence, which avoids needing an event ID or a distinct count.
    # array_position cannot locate a null key, so detect its first occurrence by an increase in distinct keys.
    index = col("index")
    before, after = (
        array_size(array_distinct(F.slice("keys", 1, length)))
        for length in (index, index + 1)
    )
    is_first = coalesce(
        array_position("keys", col("entry.key")) == index + 1, after > before
    )
    is_set = {
        value_type: col(f"entry.value.{value_type}_value").isNotNull()
        for value_type in VALUE_TYPES
    }
    shard_counts = entries.groupBy(
        "event_name", col("entry.key").alias("param_key"), "event_date"
    ).agg(
        count("*").alias("entries"),
        count_if(is_first).alias("events"),
        *(
            count_if(is_set[value_type]).alias(f"{value_type}_entries")
            for value_type in VALUE_TYPES
        ),
        count_if(~greatest(*is_set.values())).alias("empty_entries"),
    )
    # String min/max needs a sort-based aggregate, so run it on the per-shard counts rather than on every entry.
    return shard_counts.groupBy("event_name", "param_key").agg(
        *(F.sum(name).alias(name) for name in shard_counts.columns[3:]),
        F.min("event_date").alias("first_shard"),
        F.max("event_date").alias("last_shard"),
    )


def param_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog each event's parameters and their value types to detect tags that send the wrong type."""
    return catalog_params(SiteData(spark, data_dir).daily_events())


def compute_weekly_coverage(events: DataFrame) -> DataFrame:
    """Compute the share of viewed page loads that reported each metric, by week and browser."""
    viewed = bool_or(col("event_name") == "page_view").alias("viewed")
    loads = filter_not_null(
        page_loads(events, "browser", extra=[viewed]).filter("viewed"), "started_at"
    )
    counts = loads.groupBy(
        week_start(date_at_offset("started_at")).alias("week_start"), "browser"
    ).agg(
        count("*").alias("page_loads"),
        *(count(metric.lower()).alias(metric) for metric in METRICS),
    )
    return counts.unpivot(
        ["week_start", "browser", "page_loads"],
        list(METRICS),
        "metric_name",
        "reported",
    ).select(
        "week_start",
        "browser",
        "metric_name",
        "page_loads",
        "reported",
        (col("reported") / col("page_loads")).alias("coverage"),
    )


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metric's page load coverage by browser and week to detect collection gaps and broken tags."""
    return compute_weekly_coverage(SiteData(spark, data_dir).daily_events())


def audit_resends(events: DataFrame) -> DataFrame:
    """Validate each series of reports that share a metric name and ID.

    The summary keeps a series' maximum value, which should also be its latest. Each report includes the delta from
    the previous one, so deltas that do not sum to the latest value indicate a lost report.
    """
    series_key = ["metric_id", "event_name"]
    report_cols = ["event_timestamp", "metric_value", "metric_delta"]
    flat = filter_not_null(
        flatten(events, *series_key, *report_cols, SESSION, named=METRICS),
        "metric_id",
        "event_timestamp",
    )
    reports = (
        flat.filter(is_finite("metric_value") & is_finite("metric_delta"))
        .groupBy(*series_key, *report_cols)
        .agg(
            F.min(SESSION).alias("least_session"),
            F.max(SESSION).alias("greatest_session"),
        )
    )
    series = reports.groupBy(*series_key).agg(
        count("*").alias("reports"),
        F.max(struct("event_timestamp", "metric_value"))["metric_value"].alias("last"),
        F.max("metric_value").alias("largest"),
        F.sum("metric_delta").alias("deltas"),
        (F.min("least_session") < F.max("greatest_session")).alias("is_split"),
    )
    return series.groupBy(col("event_name").alias("metric_name")).agg(
        count("*").alias("series"),
        count_if(col("reports") > 1).alias("resent"),
        count_if(col("last") < col("largest")).alias("last_below_largest"),
        count_if(F.abs(col("deltas") - col("last")) > DELTA_TOLERANCE).alias(
            "deltas_off"
        ),
        count_if("is_split").alias("split_sessions"),
    )


def metric_resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often metrics are resent, whether the maximum value is the latest, and whether reports were lost."""
    return audit_resends(SiteData(spark, data_dir).daily_events())


def find_outliers(measurements: DataFrame, iqr_multiplier: float = 10) -> DataFrame:
    """Return measurements that are negative or exceed p75 + `iqr_multiplier` * IQR for their metric and device."""
    keys = ["metric_name", "device_category"]
    df = materialize(
        measurements.select(*SUMMARY_KEY, *keys, "page_path", "metric_value")
    )
    upper_fence = col("p75") + iqr_multiplier * (col("p75") - col("p25"))
    fences = materialize(
        percentiles(df, keys, [25, 75]).select(*keys, upper_fence.alias("upper_fence"))
    )
    value = col("metric_value")
    reason = when(value < 0, "negative").when(value > col("upper_fence"), "extreme")
    return filter_not_null(
        join_lookup(df, fences, keys).withColumn("reason", reason), "reason"
    )


def measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid measurements and extreme outliers within each metric and device category."""
    return find_outliers(SiteData(spark, data_dir).measurements())
