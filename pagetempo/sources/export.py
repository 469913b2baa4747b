"""Readers for the event export. Schemas are always explicit, never inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagetempo.schema import EVENT_SCHEMA


def read_with_schema(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files with the given schema. Extra columns are ignored and missing columns are null."""
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def read_shards(spark: SparkSession, *patterns: str) -> DataFrame:
    """Read all shards matching the paths or glob patterns into one DataFrame of nested events.

    `export/events_*` matches both daily and intraday shards; `export/events_[0-9]*` matches only daily shards.
    """
    return read_with_schema(spark, EVENT_SCHEMA, *patterns)
