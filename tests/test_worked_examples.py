"""Test reports on small synthetic datasets against hand-computed values, covering ties, boundaries and nulls."""

import itertools
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from pagetempo.catalog import discover_queries
from pagetempo.functions.times import DAY, HOUR, MINUTE, SECOND
from pagetempo.schema import PAGE_GROUP_SCHEMA, RELEASE_SCHEMA
from tests.builders import (
    START_MICROS,
    day,
    event,
    timestamp_at,
    make_threshold_rows,
    param,
    write_site,
)
from tests.compare import to_records

QUERIES = discover_queries()
EXAMPLES = {}
IDS = itertools.count()


def example(build):
    """Register a function that returns the input tables and expected rows for the query of the same name."""
    EXAMPLES[build.__name__] = build
    return build


def make_metric_events(
    name: str,
    *values: float,
    session: int = 1,
    page: str | None = None,
    params=(),
    **columns,
) -> list[dict]:
    """Build one event per value, each with a unique metric ID."""
    params = [*params, *[("page_location", page)] * bool(page)]
    return [
        event(name, session, str(next(IDS)), value, params=params, **columns)
        for value in values
    ]


def load(values: dict[str, float], **columns) -> list[dict]:
    """Build the events for one page load: a page view plus one event per metric."""
    shared_columns = {"batch_page_id": next(IDS), **columns}
    return [
        row
        for name, value in {"page_view": None, **values}.items()
        for row in make_metric_events(name, value, **shared_columns)
    ]


def daily(*event_lists: list[dict], **tables) -> dict:
    return {"daily_events": list(itertools.chain(*event_lists)), **tables}


@example
def experiment_comparison():
    def make_visitor_events(variants: str, name: str, *values: float) -> list[dict]:
        visitor_id = str(next(IDS))
        assignments = [
            event(
                "page_view",
                visitor=visitor_id,
                params=[("experiment_variant", variant)],
            )
            for variant in variants.split()
        ]
        return assignments + make_metric_events(name, *values, visitor=visitor_id)

    control = [
        make_visitor_events("control", "INP", 2),
        make_visitor_events("control", "INP", 3, 900),
        make_visitor_events("control", "CLS", 1),
    ]
    treatment = [
        make_visitor_events("b", "INP", 1),
        make_visitor_events("b", "INP", 2),
        make_visitor_events("b", "CLS", 1),
        make_visitor_events("b", "FID", 1),
    ]
    unassigned = [
        make_visitor_events("b control", "INP", 0),
        make_visitor_events("", "INP", 0),
    ]
    # Mann-Whitney U for scores 1, 2 vs. 2, 3: three wins and a tie. The variance is 4 / 12 * (5 - 6 / 12).
    expected = [
        ("CLS", "b", 1, 1, 1, 1, 0.5, None),
        ("INP", "b", 2, 2, 1, 2, 3.5 / 4, 1.5 / math.sqrt(1.5)),
    ]
    return daily(*control, *treatment, *unassigned), expected


@example
def metric_correlations():
    loads = [
        load({"LCP": n, "CLS": n // 5, "TTFB": 7, "INP": n or math.inf})
        for n in range(10)
    ]
    # The sum of squared deviations is 82.5 for ranks 1 to 10 and 62.5 for five 3s and five 8s. INP has only nine finite values.
    expected = [
        ("CLS", "LCP", math.sqrt(62.5 / 82.5)),
        ("CLS", "TTFB", None),
        ("LCP", "TTFB", None),
    ]
    return daily(*loads, *loads), [
        (None, a, b, 10, correlation) for a, b, correlation in expected
    ]


@example
def page_change_points():
    series = {
        "flat": [1] * 14,
        "late": [1] * 11 + [9] * 3,
        "short": [1] * 6 + [9] * 7,
        "step": [1] * 6 + [5] + [9] * 7,
    }
    series[None] = series["step"]
    rows = [
        make_metric_events("INP", value, page=page, at=2 * n * DAY)
        for page in series
        for n, value in enumerate(series[page])
    ]
    # The 5 costs 4 in either segment, so the tie goes to the earlier split. Three 9s are just enough to set the median of five values.
    expected = [
        ("flat", day(10), 1, 1),
        ("late", day(18), 1, 9),
        ("step", day(12), 1, 9),
    ]
    return daily(*rows), [(page, "INP", 14, *change) for page, *change in expected]


@example
def release_impact():
    release_times = [
        timestamp_at(0),
        timestamp_at(DAY),
        timestamp_at(2 * DAY),
        timestamp_at(2 * DAY),
        None,
    ]
    releases = [
        dict(zip(RELEASE_SCHEMA.names, (n, "Shop.test", at, f"v{n}")))
        for n, at in enumerate(release_times, start=1)
    ]
    inp_by_offset = {-1: 900, 0: 10, DAY - 1: 20, 2 * DAY: 50}
    rows = [
        make_metric_events("INP", value, page="https://SHOP.test#top", at=at)
        for at, value in inp_by_offset.items()
    ]
    other_events = make_metric_events(
        "CLS", 0.5, page="http://shop.test/a", at=DAY
    ) + make_metric_events("INP", 7, page="http://shop.test.org/")
    return daily(*rows, other_events, site_releases=releases), [
        (1, "INP", "Shop.test", "v1", 2, 20, None, None),
        (2, "CLS", "Shop.test", "v2", 1, 0.5, None, None),
        (4, "INP", "Shop.test", "v4", 1, 50, 1, 30),
    ]


@example
def revenue_by_rating():
    def make_purchase(
        revenue: float | None, transaction_id: str | None, at: int | None
    ) -> dict:
        return event(
            "purchase",
            1,
            at=at,
            ecommerce={"purchase_revenue": revenue, "transaction_id": transaction_id},
        )

    orders = [
        make_purchase(10.0, "t", 0),
        make_purchase(30.0, "t", 1),
        make_purchase(5.0, None, None),
        make_purchase(4.0, None, None),
    ]
    inp_events = [
        make_metric_events("INP", 1, 1, 200, 999),
        *(make_metric_events("INP", value, session=value) for value in (2, 500, 501)),
    ]
    return daily(*inp_events, orders, [make_purchase(None, None, 0)]), [
        ("INP", "good", 2, 1, 0.5, 3, 35, 17.5),
        ("INP", "needs_improvement", 1, 0, 0, 0, 0, 0),
        ("INP", "poor", 1, 0, 0, 0, 0, 0),
    ]


@example
def late_arrival_profile():
    # The first two events arrive together, so neither is late. The others lag by exactly a threshold, or just over it.
    arrivals = [
        (0, -SECOND // 2),
        (-2 * DAY, -SECOND // 2),
        (-10 * MINUTE, 0),
        (-HOUR, 0),
        (-DAY - 1, 0),
        (None, 0),
    ]
    rows = [
        event("scroll", at=at, received_at=timestamp_at(received))
        for at, received in arrivals
    ]
    expected = [
        (day(-1), 2, -0.5, 172_799.5, 0, 0, 0),
        (day(0), 3, 3600, 86_400.000001, 2, 1, 1),
    ]
    return {"intraday_events": rows}, expected


@example
def core_pass_rate():
    loads = [
        {"LCP": 2500, "CLS": 0.1, "TTFB": 9999},
        {"LCP": 2501, "CLS": 0.1},
        {"CLS": 0.2, "INP": 201},
        {"INP": 201},
    ]
    return daily(*map(load, [*loads, {"TTFB": 1}, {"LCP": math.nan}])), [
        (None, None, 4, 0.25, 1, 0, 1)
    ]


@example
def page_verdict_confidence():
    # When all n values are good, the Wilson lower bound is n / (n + 1.96^2), which first exceeds 0.75 at n = 12.
    pages = {"a": [200] * 12, "b": [200] * 11, "c": [201] * 2, "d": [201], None: [1]}
    return daily(
        *(
            make_metric_events("INP", *values, page=page)
            for page, values in pages.items()
        )
    ), [
        ("a", "INP", 12, 1, 12 / 15.8416, 1, "pass"),
        ("b", "INP", 11, 1, 11 / 14.8416, 1, "undecided"),
        ("c", "INP", 2, 0, 0, 3.8416 / 5.8416, "fail"),
        ("d", "INP", 1, 0, 0, 3.8416 / 4.8416, "undecided"),
    ]


@example
def automation_impact():
    bot_events = [
        make_metric_events("INP", 900, visitor="monitor", at=n * DAY) for n in range(7)
    ]
    human_events = [
        make_metric_events("INP", 100, visitor="regular", at=n * DAY) for n in range(6)
    ]
    other_events = make_metric_events("INP", 50, visitor=None) + make_metric_events(
        "CLS", 0.5, visitor="monitor"
    )
    return daily(*bot_events, *human_events, other_events), [
        ("CLS", 1, 1, 0.5, None),
        ("INP", 14, 0.5, 900, 100),
    ]


@example
def early_p75_drift():
    intraday_events = (
        make_metric_events("INP", 10, 20, 30, 40)
        + make_metric_events("FID", 1)
        + make_metric_events("INP", 999, at=DAY)
    )
    return daily(
        make_metric_events("INP", 10, 20, 30, 40, 50),
        make_metric_events("CLS", 0.5),
        intraday_events=intraday_events,
    ), [
        (day(0), "CLS", 0, 1, None, 0.5, None),
        (day(0), "FID", 1, 0, 1, None, None),
        (day(0), "INP", 4, 5, 30, 40, 10),
    ]


@example
def shard_inventory():
    first_shard = [
        event("LCP", at=6 * HOUR),
        event("lcp", at=6 * HOUR - 1),
        *[event("purchase", at=None, visitor=None)] * 2,
    ]
    return daily(
        first_shard,
        [event("scroll", at=2 * DAY + 6 * HOUR)] * 2,
        [event("scroll", at=3 * DAY + 6 * HOUR)],
    ), [
        (day(0), 4, 3, 1, 1, "ok"),
        (day(1), 0, 0, 0, 0, "missing"),
        (day(2), 2, 0, 1, 0, "ok"),
        (day(3), 1, 0, 1, 0, "thin"),
    ]


@example
def event_fate_accounting():
    purchases = [
        event("purchase", session, revenue=revenue)
        for session, revenue in {None: 1.0, 1: 2.0, 2: 4.0}.items()
    ]
    outcomes = [
        ("label_only", 2, 2),
        ("no_session", 1, 1),
        ("other_name", 2, None),
        ("summarised", 2, 4),
    ]
    other_events = [
        event("first_visit", 1),
        event("CLS", 2),
        event(None),
        event("LCP "),
    ]
    return daily(purchases, other_events), [
        ("20240304", *outcome) for outcome in outcomes
    ]


@example
def intraday_reconciliation():
    unnamed_event = event(None, at=None, visitor=None)
    scroll_event = event("scroll")
    intraday_events = [unnamed_event, event("scroll", at=1)] * 2
    tables = daily(
        [unnamed_event] * 3,
        [scroll_event, event("scroll", at=DAY)],
        intraday_events=intraday_events,
    )
    return tables, [
        ("20240304", None, 3, 2, 2, 1, 0),
        ("20240304", "scroll", 1, 2, 0, 1, 2),
    ]


@example
def session_id_collisions():
    matching_labels = [
        event("first_visit", 1, visitor=visitor_id)
        for visitor_id in ("a", "A", "A", None)
    ]
    conflicting_labels = [
        event("LCP", 2, visitor=visitor_id, params=[("session_engaged", visitor_id)])
        for visitor_id in ("0", "1")
    ]
    no_collision = [event("LCP", 3), event("scroll", 3, visitor="other")]
    return daily(matching_labels, conflicting_labels, no_collision), [
        (1, 2, 2, 0, 3, False),
        (2, 2, 0, 1, 2, True),
    ]


@example
def metric_resend_audit():
    def make_cls_event(
        metric_id: str, value: float, delta: float, at: int, session: int = 1
    ) -> dict:
        return event(
            "CLS", session, metric_id, value, at=at, params=[("metric_delta", delta)]
        )

    duplicates = [make_cls_event("copied", 0.5, 0.5, 0)] * 2
    decreasing = [
        make_cls_event("fell", 0.5, 0.5, 0),
        make_cls_event("fell", 0.25, -0.25, 1, 2),
    ]
    same_timestamp = [
        make_cls_event("tied", 0.25, 0.25, 0),
        make_cls_event("tied", 0.5, 0.25, 0),
    ]
    missing_delta = [make_cls_event("lost", 0.5, 0.25, 0)]
    return daily(
        duplicates,
        decreasing,
        same_timestamp,
        missing_delta,
        [make_cls_event("odd", 1.0, math.nan, 0)],
    ), [("CLS", 4, 2, 1, 1, 1)]


@example
def measurement_outliers():
    values = {"below": -1, "zero": 0, "on": 12, None: 13}
    boundary_events = [
        event("INP", 1, metric_id, value) for metric_id, value in values.items()
    ]
    expected = [
        (1, None, "INP", None, None, 13, 12, "extreme"),
        (1, "below", "INP", None, None, -1, 12, "negative"),
    ]
    return daily(boundary_events, make_metric_events("INP", *[1, 2] * 4)), expected


@example
def param_key_catalog():
    entries = [
        ("k", ""),
        ("k", {"int_value": 1, "double_value": 1.0}),
        ("k", None),
        (None, {}),
    ]
    rows = [
        event("a", None, params=entries),
        event("a", None, at=DAY, params=[("k", {"float_value": 1.0})]),
    ]
    return daily(rows, [event("b", None)]), [
        ("a", None, 1, 1, 0, 0, 0, 0, 1, "20240304", "20240304"),
        ("a", "k", 4, 2, 1, 1, 1, 1, 1, "20240304", "20240305"),
    ]


@example
def weekly_page_regressions():
    weekly_inp = {
        "worse": (200, 251),
        "edge": (200, 250),
        "good": (1, 200),
        "from zero": (0, 201),
        "gap": (1, None, 900),
    }
    rows = [
        make_metric_events("INP", *[value] * 5, page=page, at=7 * n * DAY)
        for page in weekly_inp
        for n, value in enumerate(weekly_inp[page])
    ]
    small_sample = make_metric_events(
        "INP", *[1] * 4, page="thin"
    ) + make_metric_events("INP", *[900] * 5, page="thin", at=7 * DAY)
    expected = [
        ("from zero", "INP", day(7), 5, 201, 5, 0, None),
        ("worse", "INP", day(7), 5, 251, 5, 200, 1.255),
    ]
    return daily(*rows, small_sample), expected


@example
def breach_episodes():
    rows = [
        make_metric_events("INP", value, at=n * DAY)
        for n, value in enumerate([300, 300, 200, 201, None, 400])
    ]
    episodes = [(0, 1, 2, 300, False), (3, 3, 1, 201, False), (5, 5, 1, 400, True)]
    return daily(*rows), [
        ("INP", None, day(start), day(end), n, n, p75, day(start), is_open)
        for start, end, n, p75, is_open in episodes
    ]


@example
def traffic_mix_decomposition():
    earlier = make_metric_events("INP", 200, 201, at=DAY) + make_metric_events(
        "INP", 900, at=DAY - 1
    )
    later = make_metric_events("INP", 1, at=15 * DAY) + make_metric_events(
        "INP", 1, 900, 900, at=28 * DAY, geo={"country": "Peru"}
    )
    return daily(earlier, later, make_metric_events("CLS", 1, at=28 * DAY)), [
        ("INP", None, None, 1, 0.25, 0.5, 1, -0.5625, 0.3125),
        ("INP", None, "Peru", 0, 0.75, 1 / 3, 1 / 3, 0.25, 0),
    ]


@example
def url_section_rollup():
    pages = {
        "https://SHOP.test/A//b/": 1,
        "http://shop.test/A#/c": 2,
        "https://shop.test": 3,
        "ftp://shop.test/A": 9,
    }
    return daily(
        *(make_metric_events("INP", value, page=page) for page, value in pages.items())
    ), [
        ("shop.test", "INP", 0, 3, 3, 3),
        ("shop.test/A", "INP", 1, 2, 2, 2),
        ("shop.test/A/b", "INP", 2, 1, 1, 1),
    ]


@example
def page_group_scorecard():
    rules = [
        dict(zip(PAGE_GROUP_SCHEMA.names, rule))
        for rule in [("/a", "outer"), ("/a_", "inner"), ("/%", "inner")]
    ]
    pages = {"/ab": 201, "/a_b": 200, "/%20": 1, "/A": 5, None: 900}
    return daily(
        *(make_metric_events("INP", value, page=page) for page, value in pages.items()),
        page_groups=rules,
    ), [
        ("inner", "INP", 2, 2, 200, 1, True),
        ("outer", "INP", 1, 1, 201, 0, False),
        ("unassigned", "INP", 2, 1, 900, 0.5, False),
    ]


@example
def page_assessment():
    counts = {"fails": (5, 5, 5), "passes": (5, 5, 4), "unknown": (5, 4, 5)}
    values = {"LCP": 2500, "CLS": 0.1, "INP": 201}
    rows = [
        make_metric_events(name, *[values[name]] * n, page=page)
        for page in counts
        for name, n in zip(values, counts[page])
    ]
    return daily(*rows), [
        ("fails", None, 15, 2.5, 0.1, 201, "fail"),
        ("passes", None, 14, 2.5, 0.1, None, "pass"),
        ("unknown", None, 14, 2.5, None, 201, "insufficient"),
    ]


@example
def slowest_pages():
    pages = {
        "a": [5] * 10,
        "B": [5] * 10,
        "busy": [5] * 11,
        "rare": [9] * 9,
        None: [9] * 10,
    }
    ranking = [(1, "busy", 11), (2, "B", 10), (3, "a", 10)]
    rows = [
        make_metric_events("INP", *values, page=page) for page, values in pages.items()
    ]
    return daily(*rows), [
        ("INP", rank, page, count, 5, count / 40) for rank, page, count in ranking
    ]


@example
def debug_target_ranking():
    targets = {
        "z": [1, 201, 300],
        "b": [201],
        "a": [201],
        "c": [201],
        "fine": [200],
        "": [900],
    }
    rows = [
        make_metric_events("INP", *values, page="p", params=[("debug_target", name)])
        for name, values in targets.items()
    ]
    ranking = [
        (1, "z", 3, 2, 300, 0.4),
        (2, "a", 1, 1, 201, 0.2),
        (3, "b", 1, 1, 201, 0.2),
    ]
    return daily(*rows), [("INP", "p", *row) for row in ranking]


@example
def lcp_phase_breakdown():
    phases = [("p", 0, 40, 80)] * 5 + [
        ("p", 50, 40, 900),
        ("p", -1, 40, 900),
        ("p", 0, None, 900),
    ]
    phases += [("q", 1, 2, 3)] * 4
    loads = [
        load(dict(zip(("TTFB", "FCP", "LCP"), timings)), page=page)
        for page, *timings in phases
    ]
    return daily(*loads), [("p", 5, 0, 40, 40, "paint")]


@example
def prefetch_candidates():
    navigation_path = [("a", 9000), ("a", 9000), ("c", 1000), ("a", None), ("b", 3000)]
    loads = [load({"LCP": lcp}, page=page) for page, lcp in navigation_path] + [
        load({"LCP": 1}, page="d", session=2)
    ]
    return daily(*loads), [
        ("a", 1, "b", 1, 0.5, 3),
        ("a", 2, "c", 1, 0.5, 1),
        ("c", 1, "a", 1, 1, None),
    ]


@example
def exit_rate_by_rating():
    loads = [
        load({"INP": 500}, page="p", session=session) for session in (1, 1, 2, 3, 4)
    ]
    small_sample = [load({"INP": 501}, page="p", session=5)]
    return daily(*loads, load({}, session=4), *small_sample), [
        ("p", "INP", "needs_improvement", 5, 3, 0.6)
    ]


@example
def back_navigation_cache_report():
    navigations = [
        ("back-forward-cache", None),
        ("back-forward", 1000),
        ("back-forward", None),
        ("navigate", 9000),
    ]
    loads = [
        load({"LCP": lcp}, page="p", params=[("navigation_type", nav_type)])
        for nav_type, lcp in navigations
    ]
    return daily(*loads), [("p", 1, 2, 1 / 3, None, 1)]


@example
def rating_distribution():
    rows = make_metric_events("INP", -1, 200, 500, 501) + make_metric_events(
        "INP", 201, math.inf, at=-1
    )
    return daily(rows), [
        (day(-7), "INP", None, 1, 0, 1, 0, 0, 0),
        (day(0), "INP", None, 4, 2, 1, 1, 0.5, 0.25),
    ]


@example
def hour_of_week_profile():
    rows = (
        make_metric_events("INP", 10, at=6 * HOUR - 1)
        + make_metric_events("INP", 40, at=6 * HOUR)
        + make_metric_events("CLS", 0)
    )
    return daily(rows), [
        ("CLS", 7, 18, 1, 0, None),
        ("INP", 1, 0, 1, 40, 1),
        ("INP", 7, 23, 1, 10, 0.25),
    ]


@example
def metric_histogram():
    counts = {0: 2, 1: 1, 40: 1}
    cumulative_shares = [0.5, *[0.75] * 39, 1]
    expected = [
        ("INP", bucket, 20 * bucket, counts.get(bucket, 0), cumulative_shares[bucket])
        for bucket in range(41)
    ]
    return daily(make_metric_events("INP", -5, 19, 20, 1e300)), expected


@example
def daily_p75_trend():
    empty_days = [(day(n), "INP", 0, None, None, None) for n in range(1, 7)]
    expected = [
        (day(0), "INP", 4, 3, None, None),
        *empty_days,
        (day(7), "INP", 5, 4, 3, 1),
    ]
    return (
        daily(
            make_metric_events("INP", 1, 2, 3, 4),
            make_metric_events("INP", 1, 2, 3, 4, 5, at=7 * DAY),
        ),
        expected,
    )


@example
def rolling_28_day_p75():
    rows = (
        make_metric_events("INP", 9)
        + make_metric_events("INP", 1, 2, 3, at=27 * DAY)
        + make_metric_events("CLS", 1, at=28 * DAY)
    )
    last_windows = [
        (day(27), "INP", None, 4, 2, 3),
        (day(28), "CLS", None, 1, 1, 1),
        (day(28), "INP", None, 3, 1, 3),
    ]
    return (
        daily(rows),
        [(day(n), "INP", None, 1, 1, 9) for n in range(27)] + last_windows,
    )


@example
def checkout_funnel_by_speed():
    sequential_events = [
        event(name, at=at)
        for at, name in enumerate(
            ["add_to_cart", "view_item", "add_to_cart", "purchase"]
        )
    ]
    simultaneous_events = [event(name, 2) for name in ("view_item", "add_to_cart")]
    lcp_events = (
        make_metric_events("LCP", 9000, 2500)
        + make_metric_events("LCP", 1, session=2)
        + make_metric_events("LCP", 9000, session=2, at=1)
    )
    steps = [
        ("session", 2, None),
        ("view_item", 2, 1),
        ("add_to_cart", 1, 0.5),
        ("begin_checkout", 0, 0),
    ]
    expected = [
        ("good", index, *step)
        for index, step in enumerate([*steps, ("purchase", 0, None)])
    ]
    return daily(sequential_events, simultaneous_events, lcp_events), expected


@example
def return_cohorts_by_first_lcp():
    first_visits = [
        event("first_visit", visitor=visitor_id, at=6 * DAY) for visitor_id in "ab"
    ]
    activity = [
        event("scroll", visitor=visitor_id, at=n * DAY)
        for visitor_id, n in [("a", -1), ("a", 7), ("a", 8), (None, 14)]
    ]
    expected = [
        (day(0), "unmeasured", week, 2, active, active / 2)
        for week, active in enumerate([2, 1, 0])
    ]
    return daily(first_visits, activity), expected


@example
def session_measurement_parts():
    def make_measurement(index: int) -> dict:
        fields = {
            "event_timestamp": timestamp_at(index // 150 * HOUR),
            "metric_id": f"{index:03}",
            "metric_name": "INP",
        }
        return {**fields, "metric_value": index, "page_path": None}

    rows = [
        event("INP", 1, f"{index:03}", index, at=index // 150 * HOUR)
        for index in range(201)
    ]
    parts = [
        list(map(make_measurement, indices))
        for indices in (range(100), range(100, 200), [200])
    ]
    return daily(rows), [
        (1, day(0), n, "Returning user", "Not engaged", len(part), part)
        for n, part in enumerate(parts)
    ]


@example
def session_measurement_arrays():
    def make_measurement(at: int, metric_id: str | None) -> dict:
        fields = {"event_timestamp": timestamp_at(at), "metric_id": metric_id}
        return {**fields, "metric_name": "LCP", "metric_value": 1.5, "page_path": None}

    reports_by_day = [[(0, None), (0, "B"), (0, "b"), (DAY - 1, "a")], [(DAY, "c")]]
    rows = [
        event("LCP", 1, metric_id, 1500, at=at)
        for reports in reports_by_day
        for at, metric_id in reversed(reports)
    ]
    later = [
        event("first_visit", 1, "d", at=2 * DAY),
        event("LCP", 1, "e", math.nan, at=2 * DAY),
    ]
    arrays = [
        [make_measurement(*report) for report in reports] for reports in reports_by_day
    ]
    return daily(rows, later), [
        (1, day(n), "New user", "Not engaged", len(array), array)
        for n, array in enumerate(arrays)
    ]


@example
def ambiguous_group_values():
    country_events = [
        event("LCP", 1, "m", geo={"country": name})
        for name in ("b", "B", "", "b", None)
    ]
    without_id = [
        event("first_visit"),
        event("CLS", visitor=None),
        event("scroll", visitor="w"),
    ]
    without_session = [event(name, None, "m") for name in ("LCP", "CLS")]
    expected = [
        (1, "m", "country", 3, "", "b"),
        (1, None, "event_name", 2, "CLS", "first_visit"),
    ]
    return daily(country_events, without_id, without_session), expected


@example
def metric_coverage():
    included_events = load(
        {"LCP": 1000, "CLS": math.nan, "lcp": 1}, at=7 * DAY - 1
    ) * 2 + load({})
    excluded_events = (
        make_metric_events("INP", 1, batch_page_id=-1)
        + load({"FID": 1}, at=None)
        + load({"TTFB": 1}, visitor=None)
    )
    metric_counts = {"LCP": 1, "FID": 0, "CLS": 0, "INP": 0, "TTFB": 0}
    return daily(included_events, excluded_events), [
        (day(0), None, name, 2, count, count / 2)
        for name, count in metric_counts.items()
    ]


@example
def automated_visitor_flags():
    at_load_threshold = [
        event("scroll", visitor="busy", batch_page_id=n) for n in range(200)
    ]
    below_load_threshold = [
        event("scroll", None, visitor="keen", batch_page_id=n, at=n // 199 * DAY)
        for n in range(200)
    ]
    seven_day_session = [
        event("scroll", visitor="frozen", at=n * DAY) for n in range(7)
    ]
    six_day_session = [
        event("scroll", n // 6, visitor="regular", at=n * DAY) for n in range(7)
    ]
    return daily(
        at_load_threshold,
        below_load_threshold,
        seven_day_session,
        six_day_session,
        [event("scroll", visitor=None), event("scroll", at=None)],
    ), [
        ("busy", 200, 200 / 414, 1, 200, 1, True),
        ("keen", 200, 200 / 414, 2, 199, 0, False),
        ("frozen", 7, 7 / 414, 7, 0, 7, True),
        ("regular", 7, 7 / 414, 7, 0, 6, False),
    ]


@example
def traffic_source_drilldown():
    with_source = make_metric_events(
        "INP", 200, 201, traffic_source={"medium": "cpc", "source": "a"}
    )
    without_source = make_metric_events(
        "INP", 900, traffic_source={"medium": "cpc"}, visitor=None
    )
    totals = [
        ("INP", depth, medium, None, None, 3, 1, 900, 1 / 3)
        for depth, medium in enumerate([None, "cpc"])
    ]
    sources = [("a", None, 2, 1, 201, 0.5), (None, None, 1, 0, 900, 0)]
    return daily(with_source, without_source), totals + [
        ("INP", depth, "cpc", *source) for depth in (2, 3) for source in sources
    ]


@example
def country_ranking():
    inp_by_country = {
        None: [300] * 10,
        "": [300] * 10,
        "(not set)": range(1, 11),
        "small": [900] * 9,
        "tiny": [900] * 9,
    }
    rows = [
        make_metric_events("INP", *values, geo={"country": country})
        for country, values in inp_by_country.items()
    ]
    # The overall p75 (the 36th of 48 values) comes from a country with too few samples to be ranked.
    ranking = [(None, 300, 1), ("", 300, 1), ("(not set)", 8, 3)]
    return daily(*rows), [
        ("INP", None, country, 10, p75, 900, rank) for country, p75, rank in ranking
    ]


@example
def fid_to_inp_impact():
    pages = {
        "/a": ([1, 1, 1, 100, 999], [500] * 5),
        "/b": ([101] * 5, [501] * 6),
        "/c": ([1] * 5, [501] * 4),
        None: ([1] * 5, [501] * 5),
    }
    rows = [
        make_metric_events("FID", *fid, page=page)
        + make_metric_events("INP", *inp, page=page)
        for page, (fid, inp) in pages.items()
    ]
    return daily(*rows), [
        ("/a", None, 5, 5, 100, 500, "good", "needs_improvement", True),
        ("/b", None, 5, 6, 101, 501, "needs_improvement", "poor", False),
    ]


@example
def slow_segment_mining():
    segment_columns = {"geo": {"country": "x"}, "device": {"category": "tv"}}
    # The segment has exactly 20 measurements and exactly twice the overall poor rate. The page is one measurement short.
    segment_events = make_metric_events(
        "INP", 501, 501, *[500] * 17, page="/p", **segment_columns
    ) + make_metric_events("INP", 1, **segment_columns)
    segments = [("x", None, 1), (None, "tv", 1), ("x", "tv", 2)]
    expected = [
        ("INP", country, category, None, None, None, dimension_count, 20, 2, 2)
        for country, category, dimension_count in segments
    ]
    return (
        daily(
            segment_events,
            make_metric_events("INP", *[1] * 20),
            make_metric_events("CLS", *[0] * 20, **segment_columns),
        ),
        expected,
    )


@example
def engagement_by_landing_speed():
    same_timestamp = make_metric_events(
        "LCP", 9000, 499, batch_page_id=1, params=[("session_engaged", 1)]
    )
    negative = make_metric_events("LCP", -100, session=2)
    slowest = make_metric_events("LCP", 99_000, session=4)
    faster_later = make_metric_events("LCP", 500, session=3) + make_metric_events(
        "LCP", 1, session=3, at=1
    )
    other_events = [
        event("scroll", visitor="w", batch_page_id=2),
        event("first_visit", 4),
        event("INP", 5, "m", 1),
    ]
    expected = [
        ("Returning user", 0, 2, 0.5, 0.5),
        ("Returning user", 1, 1, 0, 1),
        ("New user", 16, 1, 0, 1),
    ]
    return (
        daily(same_timestamp, negative, slowest, faster_later, other_events),
        expected,
    )


@example
def visitor_identity_clusters():
    connected_pairs = [("c", "1"), ("b", "1"), ("b", "2"), ("B", "2")]
    isolated_pairs = [("d", ""), ("e", ""), (None, "2"), (None, "3"), ("e", "3")]
    identity_events = [
        event("scroll", visitor=visitor_id, user_id=user_id)
        for visitor_id, user_id in connected_pairs + isolated_pairs
    ]
    lcp_events = make_metric_events(
        "LCP", 1000, 2000, visitor="c"
    ) + make_metric_events("LCP", 3000, 4000, visitor="B")
    singleton_clusters = [("d", "d", 1, 0, None), ("e", "e", 1, 1, None)]
    return (
        daily(identity_events, lcp_events),
        [(visitor_id, "B", 3, 2, 3) for visitor_id in "Bbc"] + singleton_clusters,
    )


@example
def page_load_vitals():
    lcp_events = make_metric_events(
        "LCP", 1000, 2500, math.inf, page="/b", at=5, batch_page_id=1
    )
    other_events = make_metric_events("CLS", -1, session=None, at=None, batch_page_id=1)
    other_events += make_metric_events(
        "scroll", 9000, page="/a?q", at=2, batch_page_id=1
    )
    null_value_events = make_metric_events("INP", None, at=None, batch_page_id=2)
    excluded_events = [
        event("page_view", batch_page_id=3),
        event("LCP", value=1),
        event("LCP", visitor=None, batch_page_id=1),
    ]
    expected = [
        ("v", 1, timestamp_at(2), "/a", None, None, 2.5, None, -1, None, None),
        ("v", 2, *[None] * 9),
    ]
    return daily(lcp_events, other_events, null_value_events, excluded_events), expected


@example
def metric_rollup():
    later = event("LCP", 1, "m", 900, at=2, visitor="a")
    earlier = event(
        "CLS", 1, "m", 2000, at=1, visitor="b", params=[("session_engaged", "1")]
    )
    return daily(
        [later, earlier, event("lcp", 1, "m", 9000)],
        [event("purchase", None, revenue=2.5)] * 2,
    ), [
        (1, "m", 2, "CLS", *[None] * 8, "a", timestamp_at(2), 2000, 1, None),
        (None, None, 2, "purchase", *[None] * 8, "v", timestamp_at(0), None, None, 5),
    ]


@example
def session_labels():
    new_user_events = [
        event("first_visit"),
        event("LCP", 1, "m", at=DAY, params=[("session_engaged", 0.5)]),
    ]
    masked_first_visit = [
        event("first_visit", 2),
        event("LCP", 2, params=[("session_engaged", -1)]),
    ]
    non_metric_events = [
        event("purchase", 3, at=None),
        event("scroll", 3, params=[("session_engaged", 1)]),
        event("scroll", 4),
    ]
    return daily(new_user_events * 2, masked_first_visit, non_metric_events), [
        (1, "New user", "Engaged", 1, timestamp_at(0), timestamp_at(DAY), 2),
        (2, "Returning user", "Not engaged", 1, timestamp_at(0), timestamp_at(0), 1),
        (3, "Returning user", "Not engaged", 0, None, None, 1),
    ]


@example
def summary_by_visitor_session():
    buyer_events = [
        event("first_visit"),
        event("LCP", 1, "m", 1500),
        event("INP", 1, "m", 80, revenue=9.0),
    ]
    non_buyer_events = [
        event("LCP", 1, "m", 4000, visitor="w"),
        event("CLS", visitor="w", params=[("session_engaged", 1)]),
    ]
    return daily(
        buyer_events,
        non_buyer_events,
        [event("purchase", revenue=3.0)] * 2,
        [event("LCP", 1, "m", 1, visitor=None)],
    ), [
        ("v", 1, "LCP", "m", 1.5, timestamp_at(0), None, "New user", "Not engaged", 6),
        ("v", 1, "INP", "m", 80, timestamp_at(0), None, "New user", "Not engaged", 6),
        (
            "w",
            1,
            "LCP",
            "m",
            4,
            timestamp_at(0),
            None,
            "Returning user",
            "Engaged",
            None,
        ),
    ]


@example
def deduplicate_shards():
    purchases = [event("purchase", at=at, revenue=5.0) for at in (0, 0, 1)]
    params = [param("a", 1), param("b", 1)]
    unnamed_events = [
        event(None, event_params=entries)
        for entries in (None, None, [], params, params[::-1])
    ]
    return daily(purchases, unnamed_events), [
        ("20240304", "purchase", 3, 2, 15, 10),
        ("20240304", None, 5, 4, None, None),
    ]


@example
def summary_input_quarantine():
    invalid_event = event(
        "LCP", None, params=[("session_engaged", "true"), ("session_engaged", 1)]
    )
    valid_event = event(
        "CLS",
        params=[("page_title", "a"), ("page_title", "a"), ("session_engaged", "0.0")],
    )
    unchecked_event = event("scroll", params=[("session_engaged", "")])
    violations = ("repeated_key", "malformed_number") * 2
    expected = [
        ("20240304", START_MICROS, "LCP", "v", violation, "session_engaged")
        for violation in violations
    ]
    return daily([invalid_event, invalid_event, valid_event, unchecked_event]), expected


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected queries in the background, four at a time, since planning dominates runtime on tiny tables."""

    def run_query(name: str, site_dir) -> list[tuple]:
        site = write_site(
            site_dir, metric_thresholds=make_threshold_rows(), **EXAMPLES[name]()[0]
        )
        return [tuple(row.values()) for row in to_records(QUERIES[name](spark, site))]

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_hand_computed_values(results, name):
    actual, (_, expected) = results[name].result(), EXAMPLES[name]()
    for row in expected:
        assert (
            tuple(
                pytest.approx(value, 1e-12) if type(value) in (int, float) else value
                for value in row
            )
            in actual
        )
    assert len(actual) == len(expected)
