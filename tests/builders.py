"""Builders for small test inputs. All visitors, accounts and addresses are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetempo.operators.measurements import measurements_from_summary
from pagetempo.schema import (
    EVENT_SCHEMA,
    SUMMARY_SCHEMA,
    TABLE_SCHEMAS,
    THRESHOLD_SCHEMA,
)

# A Monday. Test times are microsecond offsets from midnight UTC on this date.
START = datetime(2024, 3, 4)
START_MICROS = int(START.replace(tzinfo=UTC).timestamp()) * 1_000_000
METRIC_THRESHOLDS = {
    "LCP": (2.5, 4.0),
    "FID": (100.0, 300.0),
    "CLS": (0.1, 0.25),
    "INP": (200.0, 500.0),
    "TTFB": (800.0, 1800.0),
}
VALUE_FIELDS = {str: "string_value", int: "int_value", float: "double_value"}


def timestamp_at(micros: int) -> datetime:
    return START + timedelta(microseconds=micros)


def day(offset: int) -> date:
    return START.date() + timedelta(days=offset)


def param(key: str | None, value) -> dict:
    """Build an event parameter, storing `value` in the field for its type. A dict is used as the value struct as is."""
    return {
        "key": key,
        "value": (
            {VALUE_FIELDS[type(value)]: value} if type(value) in VALUE_FIELDS else value
        ),
    }


def event(
    name,
    session=1,
    metric_id=None,
    value=None,
    *,
    at=0,
    visitor="v",
    params=(),
    revenue=None,
    **columns,
):
    """Build a nested event. `params` holds extra (key, value) pairs, and `columns` sets top-level columns."""
    standard_params = {
        "ga_session_id": session,
        "metric_id": metric_id,
        "metric_value": value,
    }
    entries = [
        *((key, item) for key, item in standard_params.items() if item is not None),
        *params,
    ]
    return {
        "event_date": timestamp_at(at or 0).strftime("%Y%m%d"),
        "event_timestamp": None if at is None else START_MICROS + at,
        "event_name": name,
        "event_params": [param(*entry) for entry in entries],
        "user_pseudo_id": visitor,
        "ecommerce": {"purchase_revenue": revenue},
        **columns,
    }


def make_threshold_rows(
    metric_thresholds: dict[str, tuple[float, float]] = METRIC_THRESHOLDS,
) -> list[dict]:
    return [
        dict(zip(THRESHOLD_SCHEMA.names, (metric, *bounds)))
        for metric, bounds in metric_thresholds.items()
    ]


def make_arrow_table(
    rows: Iterable[dict], schema: StructType = EVENT_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def thresholds(
    spark: SparkSession,
    metric_thresholds: dict[str, tuple[float, float]] = METRIC_THRESHOLDS,
) -> DataFrame:
    return make_df(spark, make_threshold_rows(metric_thresholds), THRESHOLD_SCHEMA)


def make_measurement(metric: str, value: float, at: int = 0, **columns) -> dict:
    return {
        "metric_name": metric,
        "metric_value": value,
        "event_timestamp": timestamp_at(at),
        **columns,
    }


def measurements(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return measurements_from_summary(make_df(spark, rows, SUMMARY_SCHEMA))


def write_file(
    path: Path, rows: Iterable[dict], schema: StructType = EVENT_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_site(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a site's tables as Parquet files in `data_dir`. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_file(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)
