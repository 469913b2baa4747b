"""Partition layouts for tables shared across jobs. `options` are passed through to `VersionedTable`."""

import re
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod

from pagetempo.functions.times import date_at_offset
from pagetempo.schema import SESSION, SESSION_IDS_PER_DAY
from pagetempo.sources.tables import VersionedTable, safe_partition_value

NUM_SESSION_PARTITIONS = 64


def summary_table(spark: SparkSession, root: str, **options) -> VersionedTable:
    """Return the summary table, partitioned by UTC day and sorted by metric, then session.

    Dashboards filter by date range and metric, and corrections look up rows by session.
    """
    return table_by_day(
        spark, root, "event_timestamp", "metric_name", SESSION, **options
    )


def table_by_day(
    spark: SparkSession, root: str, timestamp_column: str, *cluster_by: str, **options
) -> VersionedTable:
    """Return a table partitioned by the UTC day of a timestamp column, with a separate partition for nulls."""
    return VersionedTable(
        spark,
        root,
        {"event_day": date_at_offset(timestamp_column)},
        cluster_by,
        **options
    )


def list_day_partitions(table: VersionedTable) -> dict[date, str]:
    """Map each date (years 1 to 9999) in a `table_by_day` to its partition name. Reads only metadata."""
    matches = (
        re.fullmatch(r"event_day=((?!0000)\d{4}-.*)", name)
        for name in table.version().partitions
    )
    return {date.fromisoformat(match[1]): match[0] for match in matches if match}


def table_by_shard(spark: SparkSession, root: str, *cluster_by: str) -> VersionedTable:
    """Return a table partitioned by shard date, the unit in which the export is delivered and replaced."""
    return VersionedTable(
        spark, root, {"shard": safe_partition_value(col("event_date"))}, cluster_by
    )


def table_by_property(spark: SparkSession, root: str) -> VersionedTable:
    """Return a table partitioned by `property_code`, then `shard_name`."""
    partition_by = {
        "property": safe_partition_value(col("property_code")),
        "shard": safe_partition_value(col("shard_name")),
    }
    return VersionedTable(spark, root, partition_by)


def table_by_metric(
    spark: SparkSession, root: str, *cluster_by: str, **options
) -> VersionedTable:
    """Return a table partitioned by metric, for datasets that are small relative to the events."""
    return VersionedTable(
        spark,
        root,
        {"metric": safe_partition_value(col("metric_name"))},
        cluster_by,
        **options
    )


def unpartitioned_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return a single-partition table, for lists that are always read in full."""
    return VersionedTable(spark, root, {"list": lit("all")})


def session_partition() -> Column:
    """Return the session's start day modulo the partition count, so recent sessions span only a few partitions."""
    return pmod(floor(col(SESSION) / SESSION_IDS_PER_DAY), lit(NUM_SESSION_PARTITIONS))
