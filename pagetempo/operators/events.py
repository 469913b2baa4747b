"""Flatten nested events into typed columns."""

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros

from pagetempo.functions import params
from pagetempo.functions.urls import strip_query_string

# Expressions for derived columns. Any other name resolves to the event column of that name.
DERIVED_FIELDS: dict[str, Callable[[], Column]] = {
    "event_time": lambda: timestamp_micros("event_timestamp"),
    "ga_session_id": lambda: params.integer_param("ga_session_id"),
    "metric_id": lambda: params.text_param("metric_id"),
    "metric_value": lambda: params.number_param("metric_value"),
    "metric_delta": lambda: params.number_param("metric_delta"),
    "session_engaged": lambda: params.number_or_text_param("session_engaged"),
    "page_path": lambda: strip_query_string(params.text_param("page_location")),
    "referrer_path": lambda: strip_query_string(params.text_param("page_referrer")),
    "debug_target": lambda: params.text_param("debug_target"),
    "navigation_type": lambda: params.text_param("navigation_type"),
    "connection_type": lambda: params.text_param("connection_type"),
    "experiment_variant": lambda: params.text_param("experiment_variant"),
    "country": lambda: col("geo.country"),
    "device_category": lambda: col("device.category"),
    "device_os": lambda: col("device.operating_system"),
    "browser": lambda: col("device.web_info.browser"),
    "traffic_medium": lambda: col("traffic_source.medium"),
    "traffic_name": lambda: col("traffic_source.name"),
    "traffic_source": lambda: col("traffic_source.source"),
    "purchase_revenue": lambda: col("ecommerce.purchase_revenue"),
    "transaction_id": lambda: col("ecommerce.transaction_id"),
}


@functools.cache
def _resolve_field(name: str) -> Column:
    return DERIVED_FIELDS[name]().alias(name) if name in DERIVED_FIELDS else col(name)


def flatten(
    events: DataFrame, *columns: str | Column, named: Iterable[str] | None = None
) -> DataFrame:
    """Return one flat row per event, optionally filtered to the event names in `named`. Supports streaming input."""
    if named is not None:
        events = events.filter(col("event_name").isin(*named))
    return events.select(
        [
            _resolve_field(column) if isinstance(column, str) else column
            for column in columns
        ]
    )
