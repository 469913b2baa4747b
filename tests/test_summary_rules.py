"""Test the summary's business rules on small inputs with hand-computed expected results."""

import math
import random

from pyspark.sql.functions import col, size

from pagetempo.functions.times import DAY
from pagetempo.operators.events import flatten
from pagetempo.operators.summary import summarize
from pagetempo.plans.extracts.sessions import nest_measurements, unnest_measurements
from pagetempo.schema import SUMMARY_SCHEMA
from pagetempo.site_data import SiteData
from tests.builders import START_MICROS, event, make_df, timestamp_at
from tests.compare import assert_same_rows, to_sorted_tuples


def collect_summary(spark, events, *columns):
    return to_sorted_tuples(summarize(make_df(spark, events)), *columns)


def test_output_matches_summary_schema(spark):
    assert (
        summarize(make_df(spark, [])).schema.simpleString()
        == SUMMARY_SCHEMA.simpleString()
    )


def test_requires_exact_metric_name_and_session_id(spark):
    events = [
        event(name, 1, str(name), 1)
        for name in ("LCP", "lcp", "LCP ", "FCP", None, "first_visit", "purchase")
    ]
    events += [
        event("CLS", None, "a", 1),
        event("CLS", "1", "b", 1),
        event("CLS", event_params=None),
    ]
    assert collect_summary(spark, events, "metric_id") == [("LCP",)]


def test_resent_metric_keeps_max_value_and_latest_timestamp(spark):
    events = [
        event("CLS", 1, "a", 0.3, at=1),
        event("CLS", 1, "a", 0.1, at=2),
        event("CLS", 1, "a", at=None),
    ]
    assert collect_summary(spark, events, "metric_value", "event_timestamp") == [
        (0.3, timestamp_at(2))
    ]


def test_only_lcp_groups_are_converted_to_seconds(spark):
    events = [
        event("LCP", 1, "a", 2500),
        event("INP", 1, "b", 200),
        event("LCP", 1, "c", 900),
        event("CLS", 1, "c", 0),
    ]
    assert collect_summary(spark, events, "metric_name", "metric_value") == [
        ("CLS", 900.0),
        ("INP", 200.0),
        ("LCP", 2.5),
    ]


def test_first_visit_marks_session_as_new_user_across_visitors_and_shards(spark):
    events = [
        event("LCP", 1, "a", visitor="one"),
        event("first_visit", 1, at=3 * DAY, visitor="other"),
        event("purchase", 1),
        event("LCP", 2, "b"),
        event("first_visit", 3),
    ]
    assert collect_summary(spark, events, "metric_id", "user_type") == [
        ("a", "New user"),
        ("b", "Returning user"),
    ]


def test_metric_with_null_id_masks_first_visit_and_is_attributed_revenue(spark):
    events = [
        event("LCP"),
        event("first_visit"),
        event("purchase", revenue=10.0),
        event("INP", 1, "a"),
    ]
    assert collect_summary(
        spark, events, "metric_name", "user_type", "session_revenue"
    ) == [
        ("INP", "Returning user", None),
        ("LCP", "Returning user", 10.0),
    ]


def test_session_is_engaged_if_any_included_event_has_positive_flag(spark):
    engaged_values = ["1", 1, 0.5, {"double_value": 1.0, "string_value": "abc"}]
    unengaged_values = [
        None,
        "0",
        "-1",
        "true",
        "inf",
        "",
        {"int_value": 0, "string_value": "1"},
    ]
    events = [
        event("page_view", session_id, params=[("session_engaged", 1)])
        for session_id in range(20)
    ]
    for session_id, value in enumerate(engaged_values + unengaged_values):
        events += [
            event("LCP", session_id, "a"),
            event("purchase", session_id, params=[("session_engaged", value)]),
        ]
    labels = [
        label
        for _, label in collect_summary(
            spark, events, "ga_session_id", "session_engagement"
        )
    ]
    assert labels == ["Engaged"] * len(engaged_values) + ["Not engaged"] * len(
        unengaged_values
    )


def test_dimension_columns_take_min_value_independently(spark):
    events = [
        event("LCP", 1, "a", geo=None, traffic_source={"source": "a", "medium": "z"}),
        event(
            "LCP",
            1,
            "a",
            geo={"country": "Peru"},
            traffic_source={"source": "b", "medium": "y"},
        ),
    ]
    assert collect_summary(
        spark, events, "country", "traffic_source", "traffic_medium"
    ) == [("Peru", "a", "y")]


def test_event_date_uses_utc_timestamp_instead_of_shard_date(spark):
    offsets = {"a": -1, "b": 0, "c": None, "d": -START_MICROS - 1}
    events = [
        event("LCP", 1, metric_id, at=at, event_date="19990101")
        for metric_id, at in offsets.items()
    ]
    dates = [
        date for _, date in collect_summary(spark, events, "metric_id", "event_date")
    ]
    assert dates == ["20240303", "20240304", None, "19691231"]


def test_revenue_is_independent_of_row_order(spark):
    rng = random.Random(1)
    cents = [rng.randrange(100_000) for _ in range(500)]
    events_df = make_df(spark, [event("LCP", revenue=amount / 100) for amount in cents])
    for num_partitions in (1, 7):
        assert to_sorted_tuples(
            summarize(events_df.repartition(num_partitions)), "session_revenue"
        ) == [(sum(cents) / 100,)]


def test_revenue_outside_decimal_range_is_summed(spark):
    events = [
        event("LCP", 1, revenue=1e300),
        event("LCP", 1, revenue=1.0),
        event("LCP", 2, revenue=math.inf),
    ]
    assert collect_summary(spark, events, "session_revenue") == [(1e300,), (math.inf,)]


def test_duplicated_input_changes_only_revenue(spark, odd_site):
    events_df = SiteData(spark, odd_site).daily_events()
    expected_df = summarize(events_df).withColumn(
        "session_revenue", col("session_revenue") * 2
    )
    assert_same_rows(summarize(events_df.union(events_df).repartition(5)), expected_df)


def test_page_path_strips_query_string(spark):
    paths_by_url = {
        "http://a/b?x?y": "http://a/b",
        "http://A/b#f?x": "http://A/b#f",
        "?x": None,
        "": None,
        None: None,
    }
    events = [
        event("LCP", session_id, params=[("page_location", url)])
        for session_id, url in enumerate(paths_by_url)
    ]
    assert to_sorted_tuples(
        flatten(make_df(spark, events), "ga_session_id", "page_path")
    ) == list(enumerate(paths_by_url.values()))


def test_event_param_uses_first_entry_even_if_null(spark):
    entries = [
        [1, 2.0],
        [None, 2.0],
        [{"float_value": 3.0}],
        [{"int_value": 4, "double_value": 5.0}],
        ["6"],
    ]
    events = [
        event("LCP", n, params=[("metric_value", value) for value in values])
        for n, values in enumerate(entries)
    ]
    values = [
        value
        for _, value in to_sorted_tuples(
            flatten(make_df(spark, events), "ga_session_id", "metric_value")
        )
    ]
    assert values == [1.0, None, None, 5.0, None]


def test_nest_and_unnest_round_trip_with_and_without_max_length(spark, odd_site):
    flat_df = SiteData(spark, odd_site).labelled_measurements("page_path")
    for max_length in (None, 3):
        nested_df = nest_measurements(flat_df, max_length)
        unnested_df = unnest_measurements(nested_df).drop("part")
        assert_same_rows(unnested_df, flat_df.select(unnested_df.columns))
        assert nested_df.filter(size("measurements") > 3).isEmpty() == bool(max_length)
