"""Schemas for the event export, the site's configuration tables and the summary table."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event names sent by the site's tag: the five metrics, and two events that only provide session attributes.
METRICS = ("LCP", "FID", "CLS", "INP", "TTFB")
CORE_METRICS = ("LCP", "CLS", "INP")
SESSION_MARKER_EVENTS = ("first_visit", "purchase")
SUMMARY_EVENT_NAMES = METRICS + SESSION_MARKER_EVENTS

# The event parameters that the summary reads.
SUMMARY_PARAMS = (
    "ga_session_id",
    "metric_id",
    "page_location",
    "debug_target",
    "session_engaged",
    "metric_value",
)

# The session labels that dashboards expect.
SESSION_LABELS = ("user_type", "session_engagement")
NEW_USER = "New user"
RETURNING_USER = "Returning user"
ENGAGED, NOT_ENGAGED = "Engaged", "Not engaged"

# Shards roll over at midnight in the site's time zone, which has no daylight saving time.
SITE_UTC_OFFSET_HOURS = -6

# Visitors are identified by browser cookie. Sessions are identified by session id alone, regardless of visitor.
VISITOR = "user_pseudo_id"
SESSION = "ga_session_id"
# A session id is normally the session's start time in seconds. Partitioning uses this; results do not depend on it.
SESSION_IDS_PER_DAY = 86_400

DESCRIPTIVE_COLUMNS = (
    "country",
    "device_category",
    "device_os",
    "traffic_medium",
    "traffic_name",
    "traffic_source",
    "page_path",
    "debug_target",
    "user_pseudo_id",
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


def _build_struct(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


EVENT_SCHEMA = _build_struct(
    event_date=_TEXT,
    event_timestamp=_LONG,
    event_name=_TEXT,
    event_params=ArrayType(
        _build_struct(
            key=_TEXT,
            value=_build_struct(
                string_value=_TEXT,
                int_value=_LONG,
                float_value=_DOUBLE,
                double_value=_DOUBLE,
            ),
        )
    ),
    user_pseudo_id=_TEXT,
    user_id=_TEXT,
    batch_page_id=_LONG,
    device=_build_struct(
        category=_TEXT, operating_system=_TEXT, web_info=_build_struct(browser=_TEXT)
    ),
    geo=_build_struct(country=_TEXT),
    traffic_source=_build_struct(name=_TEXT, medium=_TEXT, source=_TEXT),
    ecommerce=_build_struct(purchase_revenue=_DOUBLE, transaction_id=_TEXT),
)
INTRADAY_SCHEMA = _build_struct(*EVENT_SCHEMA, received_at=_INSTANT)
DELIVERY_SCHEMA = _build_struct(*EVENT_SCHEMA, delivered_at=_INSTANT)

DUMP_LINE_SCHEMA = _build_struct(
    line_id=_LONG, property_code=_TEXT, shard_name=_TEXT, line=_TEXT
)
ERASURE_REQUEST_SCHEMA = _build_struct(
    request_id=_LONG, user_pseudo_id=_TEXT, requested_at=_INSTANT
)
THRESHOLD_SCHEMA = _build_struct(
    metric_name=_TEXT, good_max=_DOUBLE, poor_above=_DOUBLE
)
RELEASE_SCHEMA = _build_struct(
    release_id=_LONG, host=_TEXT, released_at=_INSTANT, version=_TEXT
)
PAGE_GROUP_SCHEMA = _build_struct(url_prefix=_TEXT, page_group=_TEXT)

TABLE_SCHEMAS = {
    "daily_events": EVENT_SCHEMA,
    "intraday_events": INTRADAY_SCHEMA,
    "refresh_events": DELIVERY_SCHEMA,
    "export_lines": DUMP_LINE_SCHEMA,
    "erasure_requests": ERASURE_REQUEST_SCHEMA,
    "metric_thresholds": THRESHOLD_SCHEMA,
    "site_releases": RELEASE_SCHEMA,
    "page_groups": PAGE_GROUP_SCHEMA,
}

SUMMARY_SCHEMA = _build_struct(
    ga_session_id=_LONG,
    user_type=_TEXT,
    session_engagement=_TEXT,
    country=_TEXT,
    device_category=_TEXT,
    device_os=_TEXT,
    traffic_medium=_TEXT,
    traffic_name=_TEXT,
    traffic_source=_TEXT,
    page_path=_TEXT,
    debug_target=_TEXT,
    event_timestamp=_INSTANT,
    metric_id=_TEXT,
    metric_value=_DOUBLE,
    user_pseudo_id=_TEXT,
    session_revenue=_DOUBLE,
    metric_name=_TEXT,
    event_date=_TEXT,
)
SUMMARY_COLUMNS = tuple(SUMMARY_SCHEMA.names)
SUMMARY_KEY = ("ga_session_id", "metric_id")
