"""Measurements, the input to most reports: summary rows with a finite value and a timestamp, plus their UTC `day`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from pagetempo.functions.metrics import to_summary_units
from pagetempo.functions.numbers import is_finite
from pagetempo.functions.times import date_at_offset
from pagetempo.operators.summary import (
    select_metric_rows,
    build_session_groups,
    with_session_labels,
)
from pagetempo.schema import DESCRIPTIVE_COLUMNS


def is_valid_measurement() -> Column:
    return is_finite("metric_value") & col("event_timestamp").isNotNull()


def measurements_from_summary(summary: DataFrame) -> DataFrame:
    """Extract measurements from a summary. Passing the stored table lets reports avoid scanning the events."""
    return summary.filter(is_valid_measurement()).withColumn(
        "day", date_at_offset("event_timestamp")
    )


def measurements_from_events(events: DataFrame) -> DataFrame:
    """Compute measurements directly from events, omitting session labels to avoid an extra shuffle."""
    return measurements_from_summary(select_metric_rows(build_session_groups(events)))


def labelled_measurements_from_events(events: DataFrame, *dimensions: str) -> DataFrame:
    """Compute measurements with session labels, keeping only the descriptive columns listed in `dimensions`."""
    groups = build_session_groups(events).drop(
        "session_revenue", *(set(DESCRIPTIVE_COLUMNS) - set(dimensions))
    )
    return measurements_from_summary(select_metric_rows(with_session_labels(groups)))


def earliest_lcp(*columns: str) -> Column:
    """Aggregate groups to a struct of the earliest LCP measurement, with `lcp` in seconds and the given columns.

    Timestamp ties are broken by the smallest value. The result is null if there is no LCP measurement.
    """
    lcp_seconds = to_summary_units(col("event_name"), col("metric_value")).alias("lcp")
    candidate = struct("event_timestamp", lcp_seconds, *columns)
    return F.min(when((col("event_name") == "LCP") & is_valid_measurement(), candidate))
