"""Query the summary by its stable view name, as a dashboard would, across builds, merges and erasures."""

import functools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)

from pagetempo.functions.numbers import is_finite
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.percentiles import percentiles
from pagetempo.operators.summary import label_counts
from pagetempo.plans.summary.merge import IncrementalSummary
from pagetempo.schema import SESSION, VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize, new_scratch_path


def query_view_stats(spark: SparkSession, view_name: str) -> DataFrame:
    """Return counts and p75 per day and metric, reading the summary only through its view name."""
    summary = spark.table(view_name)
    keys = ["event_date", "metric_name"]
    counts = summary.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_distinct(SESSION).alias("sessions"),
        count_distinct(VISITOR).alias("visitors"),
        *label_counts(),
    )
    return join_lookup(
        counts,
        percentiles(summary.filter(is_finite("metric_value")), keys).select(
            *keys, "p75"
        ),
        keys,
        "left",
    )


@contextmanager
def _temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database in scratch space, so trial runs never collide with production view names."""
    database = f"trial_{uuid.uuid4().hex}"
    location = new_scratch_path(spark, "database").replace("'", r"\'")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def _merge_newest_first(summary: IncrementalSummary, deliveries: DataFrame) -> None:
    timestamps = deliveries.select(unix_micros("delivered_at")).distinct().collect()
    for (timestamp,) in sorted(timestamps, reverse=True):
        summary.merge(
            deliveries.filter(col("delivered_at") == timestamp_micros(lit(timestamp)))
        )


def summary_stable_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view's statistics after each run: build, merge deliveries, erase, and replay the deliveries."""
    site = SiteData(spark, data_dir)
    root = new_scratch_path(spark, "named")
    run_stats = []
    runs = [
        lambda summary: summary.build(site.daily_events()),
        lambda summary: summary.merge(site.refresh_events()),
        lambda summary: summary.erase(site.erasure_requests()),
        lambda summary: _merge_newest_first(summary, site.refresh_events()),
    ]
    with _temporary_database(spark) as database:
        view_name = f"{database}.web_vitals_summary"
        for run_number, run in enumerate(runs, start=1):
            run(IncrementalSummary(spark, root, view_name))
            run_stats.append(
                materialize(
                    query_view_stats(spark, view_name).select(
                        lit(run_number).alias("run_number"), "*"
                    )
                )
            )
    return functools.reduce(DataFrame.union, run_stats)
