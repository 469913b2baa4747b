"""Build one summary table per property from JSON dumps or nested event shards."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, split
from pyspark.sql.types import StructType

from pagetempo.functions.numbers import is_finite
from pagetempo.operators.erased import ErasedVisitors, exclude_erased_by
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.percentiles import percentiles
from pagetempo.operators.summary import extract_reports, label_counts, summarize_reports
from pagetempo.schema import EVENT_SCHEMA, SESSION, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from pagetempo.site_data import SiteData
from pagetempo.sources.folders import Folder
from pagetempo.sources.json_lines import ACCEPTED, parse_lines
from pagetempo.sources.layouts import (
    unpartitioned_table,
    summary_table,
    table_by_property,
)
from pagetempo.sources.scratch import materialize, new_scratch_path
from pagetempo.sources.tables import VersionedTable, new_write_id, read_folders

CODE, SHARD_PREFIX = "property_code", "events_"
# Maximum number of property tables opened or committed concurrently.
FILE_IO_THREADS = 16


@dataclass(frozen=True)
class PropertyRun:
    """Result of a run: the published property codes, their input events, and the rejected non-numeric codes."""

    published: list[str]
    events: DataFrame
    refused: DataFrame


def property_table(spark: SparkSession, target: str, code: str) -> VersionedTable:
    return summary_table(spark, f"{target}/{CODE}={code}")


def rejected_codes_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the table of distinct property codes rejected by any run for this target."""
    return unpartitioned_table(spark, f"{target}/refused")


def publish_properties(
    lines: DataFrame, target: str, properties: Iterable[str] | None = None
) -> PropertyRun:
    """Overwrite the summary tables under `target` for the given properties (default: all in the JSON dumps).

    Tables of other properties are left unchanged. All properties share one scan of the lines and one write, so
    a thousand small properties cost no more than one large one. Each table is then committed independently.
    """
    codes, rejected_codes = _validate_codes(lines, target, properties)
    events = parse_lines(_filter_property_shards(lines, codes)).filter(
        col("status") == ACCEPTED
    )
    return _publish(
        PropertyRun(
            codes, events.select(CODE, "shard_name", "event.*"), rejected_codes
        ),
        target,
    )


def publish_property_shards(
    spark: SparkSession,
    source: str,
    target: str,
    properties: Iterable[str] | None = None,
) -> PropertyRun:
    """Like `publish_properties`, but read typed shards from a `table_by_property` or `source`/<code>/events_*."""
    requested_codes = None if properties is None else set(properties)
    table = table_by_property(spark, source)
    if table.exists():
        partition_codes = {
            name: re.match("property=([^/]*)", name)[1]
            for name in table.version().partitions
        }
        events = table.read(
            {
                name
                for name, code in partition_codes.items()
                if requested_codes is None or code in requested_codes
            }
        )
    else:
        raw_events = spark.read.schema(EVENT_SCHEMA).parquet(
            f"{source}/*/{SHARD_PREFIX}*"
        )
        path_parts = split("_metadata.file_path", "/+")
        depth = len(re.split("/+", Folder(spark, source).uri))
        events = raw_events.withColumns(
            {CODE: path_parts[depth], "shard_name": path_parts[depth + 1]}
        )
    codes, rejected_codes = _validate_codes(events, target, requested_codes)
    return _publish(
        PropertyRun(codes, _filter_property_shards(events, codes), rejected_codes),
        target,
    )


def _validate_codes(
    df: DataFrame, target: str, requested_codes: Iterable[str] | None
) -> tuple[list[str], DataFrame]:
    """Return the valid (numeric) and rejected codes, recording the latter without collecting them to the driver."""
    spark = df.sparkSession
    candidates = (
        df
        if requested_codes is None
        else spark.tvf.explode(lit(list(requested_codes)).cast("array<string>")).toDF(
            CODE
        )
    )
    codes = materialize(candidates.select(CODE).distinct())
    is_numeric = col(CODE).rlike(r"\A[0-9]+\z")
    rejected_codes = codes.filter(~is_numeric.eqNullSafe(True))
    rejected_table = rejected_codes_table(spark, target)
    rejected_table.append(
        rejected_codes.subtract(rejected_table.read(like=rejected_codes))
    )
    return (
        sorted(code for (code,) in codes.filter(is_numeric).collect()),
        rejected_codes,
    )


def _filter_property_shards(df: DataFrame, codes: list[str]) -> DataFrame:
    return df.filter(col(CODE).isin(codes) & col("shard_name").startswith(SHARD_PREFIX))


def _publish(run: PropertyRun, target: str) -> PropertyRun:
    spark = run.events.sparkSession
    write_id = new_write_id()
    tables = [property_table(spark, target, code) for code in run.published]
    versions = _parallel_map(VersionedTable.version, tables)
    erasure_lists = list(map(ErasedVisitors, tables))
    erased_by_code = dict(
        compress(
            zip(run.published, erasure_lists),
            _parallel_map(ErasedVisitors.exists, erasure_lists),
        )
    )
    reports = exclude_erased_by(extract_reports(run.events, CODE), CODE, erased_by_code)
    summary = summarize_reports(reports, within=[CODE]).withColumn(
        "write", lit(write_id)
    )
    summary_table(spark, target).write_files(
        summary, target, outer_levels=[CODE, "write"]
    )
    _parallel_map(
        lambda table, base: table.commit(
            base, SUMMARY_SCHEMA, table.folders_of(write_id), drop=base.partitions
        ),
        tables,
        versions,
    )
    return run


def _parallel_map(file_operation: Callable, *iterables: Iterable) -> list:
    with ThreadPoolExecutor(FILE_IO_THREADS) as pool:
        return list(pool.map(file_operation, *iterables))


def read_properties(
    spark: SparkSession, target: str, codes: Iterable[str]
) -> DataFrame:
    """Read the summary tables of the given properties in one scan, with a `property_code` column."""
    tables = [property_table(spark, target, code) for code in codes]
    versions = zip(tables, _parallel_map(VersionedTable.version, tables))
    folders = [
        f"{table.root}/{folder}"
        for table, version in versions
        for folder in version.folders
    ]
    schema = StructType([*SUMMARY_SCHEMA]).add(CODE, "string").add("write", "string")
    return read_folders(spark, schema, folders, basePath=target).select(
        CODE, *SUMMARY_COLUMNS
    )


def build_run_report(run: PropertyRun, target: str) -> DataFrame:
    """Return one row per property code with its `status` and, if published, its input and output statistics."""
    spark = run.events.sparkSession
    summary = read_properties(spark, target, run.published)
    input_stats = run.events.groupBy(CODE).agg(
        count_distinct("shard_name").alias("shards"), count("*").alias("events")
    )
    output_stats = summary.groupBy(CODE).agg(
        count("*").alias("summary_rows"),
        count_distinct(SESSION).alias("sessions"),
        *label_counts(),
        F.max("event_date").alias("last_event_date"),
    )
    lcp_percentiles = percentiles(
        summary.filter((col("metric_name") == "LCP") & is_finite("metric_value")),
        [CODE],
    )
    report = spark.tvf.explode(lit(run.published).cast("array<string>")).toDF(CODE)
    report = report.withColumn("status", lit("published"))
    for stats in (
        input_stats,
        output_stats,
        lcp_percentiles.select(CODE, col("p75").alias("lcp_p75")),
    ):
        report = join_lookup(report, stats, [CODE], "left")
    count_columns = [name for name, data_type in report.dtypes if data_type == "bigint"]
    return report.fillna(0, count_columns).unionByName(
        run.refused.withColumn("status", lit("refused")), True
    )


def summary_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a summary table for each numeric property code in the JSON dumps and return their combined rows."""
    lines = SiteData(spark, data_dir).export_lines()
    target = new_scratch_path(spark, "properties")
    return read_properties(spark, target, publish_properties(lines, target).published)
