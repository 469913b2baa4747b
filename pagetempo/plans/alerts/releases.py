"""Attribution of measurements to the release that was active at the time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lead, least, sequence

from pagetempo.functions.times import date_at_offset
from pagetempo.functions.urls import ascii_lower, extract_host
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.percentiles import percentiles
from pagetempo.site_data import SiteData

RELEASE_ORDER = ["released_at", "release_id"]


def with_active_release(measurements: DataFrame, releases: DataFrame) -> DataFrame:
    """Add the `release_id` active on the page's host at event time, or null. Ties resolve to the highest id.

    This as-of join runs as an equi-join on host and day, so each measurement is compared only with releases active
    that day. For days after a host's last release, the join key is capped at that release's date.
    """
    host_window = Window.partitionBy("_host")
    release_intervals = (
        filter_not_null(releases, "released_at")
        .withColumn("_host", ascii_lower("host"))
        .withColumn(
            "replaced_at", lead("released_at").over(host_window.orderBy(*RELEASE_ORDER))
        )
    )
    last_release_days = release_intervals.groupBy("_host").agg(
        F.max(date_at_offset("released_at")).alias("_last_day")
    )
    active_days = sequence(
        date_at_offset("released_at"),
        date_at_offset(coalesce("replaced_at", "released_at")),
    )
    releases_by_day = release_intervals.select(
        col("_host").alias("live_host"),
        explode(active_days).alias("live_day"),
        *RELEASE_ORDER,
        "replaced_at"
    )
    event_time = col("event_timestamp")
    join_conditions = [
        col("_host") == col("live_host"),
        least("day", "_last_day") == col("live_day"),
        event_time >= col("released_at"),
        col("replaced_at").isNull() | (event_time < col("replaced_at")),
    ]
    with_host = join_lookup(
        measurements.withColumn("_host", extract_host(col("page_path"))),
        last_release_days,
        ["_host"],
        "left",
    )
    return with_host.join(releases_by_day, join_conditions, "left").select(
        *measurements.columns, "release_id"
    )


def compare_releases(measurements: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute the p75 per release and metric, and its change from the host's previous release with that metric."""
    with_release = filter_not_null(
        with_active_release(measurements, releases), "release_id"
    )
    release_stats = join_lookup(
        percentiles(with_release, ["release_id", "metric_name"]),
        releases,
        ["release_id"],
    )
    release_window = Window.partitionBy(ascii_lower("host"), "metric_name").orderBy(
        *RELEASE_ORDER
    )
    return release_stats.select(
        "release_id",
        "metric_name",
        "host",
        "version",
        "measurements",
        "p75",
        lag("release_id").over(release_window).alias("previous_release_id"),
        (col("p75") - lag("p75").over(release_window)).alias("p75_change"),
    )


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each release changed each metric on its host."""
    site = SiteData(spark, data_dir)
    return compare_releases(site.measurements(), site.releases())
