"""Flat tables at event, summary group and page load grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from pagetempo.operators.events import flatten
from pagetempo.operators.page_loads import page_loads
from pagetempo.operators.summary import group_values, extract_reports
from pagetempo.schema import METRICS, SUMMARY_KEY
from pagetempo.site_data import SiteData


def flat_events(events: DataFrame) -> DataFrame:
    """Flatten each event, extracting the six parameters and the nested fields used in reports. Values stay raw."""
    top_level_fields = ("event_date", "event_time", "event_name", "user_pseudo_id")
    parameters = (
        "ga_session_id",
        "metric_id",
        "debug_target",
        "metric_value",
        "session_engaged",
        "page_path",
    )
    nested_fields = (
        "country",
        "device_category",
        "device_os",
        "traffic_medium",
        "traffic_name",
        "traffic_source",
    )
    return flatten(
        events, *top_level_fields, *parameters, *nested_fields, "purchase_revenue"
    ).withColumnRenamed("event_date", "shard_date")


def flatten_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily events as a flat, typed table."""
    return flat_events(SiteData(spark, data_dir).daily_events())


def aggregate_all_groups(events: DataFrame) -> DataFrame:
    """Compute the event count and unscaled value per summary group, including groups with no session or metric."""
    return (
        extract_reports(events)
        .groupBy(*SUMMARY_KEY)
        .agg(count("*").alias("events"), *group_values())
    )


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repeated reports to one row per session and metric ID, including groups the summary filters out."""
    return aggregate_all_groups(SiteData(spark, data_dir).daily_events())


def get_measured_page_loads(events: DataFrame) -> DataFrame:
    """Return the page loads that reported at least one of the five metrics. Unreported metrics are null."""
    has_metric = bool_or(col("event_name").isin(*METRICS)).alias("sent_metric")
    loads = page_loads(
        events, "page_path", "device_category", "navigation_type", extra=[has_metric]
    )
    return loads.filter("sent_metric").drop("sent_metric")


def page_load_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page load, with a column for each metric."""
    return get_measured_page_loads(SiteData(spark, data_dir).daily_events())
