"""Generate a small site dataset with a high rate of export edge cases and data quality issues.

All data is synthetic, including the deliberately corrupted lines. Values are sampled from short lists, so ties,
boundary values and timestamps exactly 30 minutes apart are common.
"""

import json
import math
import random
from pathlib import Path

from pagetempo.functions.times import DAY, HOUR, MINUTE
from pagetempo.schema import METRICS
from tests.builders import (
    METRIC_THRESHOLDS,
    START_MICROS,
    timestamp_at,
    make_threshold_rows,
    param,
    write_site,
)

DAYS = 32
SKEWED_SESSION_ID = 7
EVENT_NAMES = [
    *METRICS,
    "FCP",
    "page_view",
    "view_item",
    "add_to_cart",
    "begin_checkout",
]
RARE_EVENT_NAMES = [
    "first_visit",
    "first_visit",
    "purchase",
    "purchase",
    "lcp",
    "LCP ",
    "",
    None,
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [None, "", " ", "(not set)", "café", "café", "Ａ", "\U0001f600"]
PAGES = [
    "https://shop.example/",
    "https://shop.example/p/a_b/1",
    "https://help.example/faq",
]
EDGE_CASE_PAGES = [
    *(
        "https://Shop.Example/p//a_b/?x=1",
        "https://shop.example/p/aXb/1#top?x",
        "http://shop.example",
        "https://",
    ),
    *(
        "https://shop.example#/p",
        "HTTPS://shop.example/",
        "app://shop.example/p",
        "https://É.example/100%/",
    ),
    *(
        "?only=query",
        "line\nbreak",
        "https://shop.example/" + "long/" * 40,
        *EDGE_CASE_TEXTS,
    ),
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -5.0,
    0.0,
    -0.0,
    1e12,
    "12",
    {"float_value": 3.0},
    {},
]
ENGAGEMENT_VALUES = [
    "1",
    1,
    0.5,
    "-1",
    "0.0",
    "true",
    "inf",
    "",
    "0.0000000001",
    {"int_value": 0, "string_value": "x"},
]
RAW_THRESHOLDS = {**METRIC_THRESHOLDS, "LCP": (2500.0, 4000.0), "FCP": (1800.0, 2500.0)}
MALFORMED_LINES = [
    *(
        None,
        "",
        "  ",
        "\t",
        "[]",
        "17",
        "null",
        "{}",
        "<html>",
        '{"event_name":null}',
        '[{"event_name":"LCP"}]',
    ),
    *(
        '{"event_name":"LCP"} x',
        '{"event_name":"LCP"}{}',
        '{"event_name":"LCP"},1',
        "{'event_name':'LCP'}",
    ),
    *(
        f'{{"event_name":"LCP","event_timestamp":{timestamp}}}'
        for timestamp in ("1.5", '""', '"n/a"', "true", "[1]", 2**63)
    ),
    *(
        f' {{"event_name":"","event_timestamp":{timestamp},"new":[1]}} '
        for timestamp in ("null", "-3", '"5"', 2**53 + 1)
    ),
    '{"event_name":"a\\u00e9\\n","geo":{"country":"\\ud83d\\ude00"},"event_params":[null,{}]}',
    '{"event_name":"twice","event_name":"twice"}',
]


class _EdgeCaseRandom(random.Random):
    def mostly(self, default, *edge_cases, chance: float = 0.06):
        return self.choice(edge_cases) if self.random() < chance else default


def write_edge_case_site(
    output_dir: Path, seed: int = 1, num_page_loads: int = 700
) -> str:
    rng = _EdgeCaseRandom(seed)
    daily_events = _generate_events(
        rng, num_page_loads, [day for day in range(DAYS) if day not in (3, 20, 21)]
    )
    intraday_events = [
        row
        for row in daily_events
        if row["event_date"] >= _shard((DAYS - 2) * DAY) and rng.random() < 0.8
    ]
    intraday_events += _generate_events(rng, num_page_loads // 5, [DAYS - 1, DAYS])
    intraday_events += rng.sample(intraday_events, len(intraday_events) // 10)
    hosts = ["shop.example", "SHOP.example", "help.example", "idle.example"]
    prefixes = [
        "https://shop.example/",
        "https://shop.example/p/a_b",
        "https://É.example/100%",
        "app",
        "none",
    ]
    return write_site(
        output_dir,
        daily_events=daily_events,
        intraday_events=[
            {**row, "received_at": _generate_arrival_time(rng, row)}
            for row in intraday_events
        ],
        refresh_events=_generate_deliveries(rng, daily_events + intraday_events),
        export_lines=_generate_dump_lines(rng, daily_events[:400]),
        erasure_requests=[
            {
                "request_id": request_id,
                "user_pseudo_id": visitor_id,
                "requested_at": timestamp_at(request_id * DAY),
            }
            for request_id, visitor_id in enumerate(
                ["v1", "v2", "v1", None, "", "unknown"]
            )
        ],
        metric_thresholds=make_threshold_rows(
            {
                "FCP": (1.0, 2.0),
                "FID": (300.0, 100.0),
                **{name: METRIC_THRESHOLDS[name] for name in ("LCP", "CLS", "INP")},
            }
        ),
        site_releases=[
            {
                "release_id": release_id,
                "host": rng.choice(hosts),
                "released_at": rng.mostly(
                    timestamp_at(
                        rng.choice([2, 9, 9, 25]) * DAY + rng.choice([0, HOUR])
                    ),
                    None,
                ),
                "version": rng.mostly(f"1.{release_id}", None),
            }
            for release_id in range(16)
        ],
        page_groups=[
            {"url_prefix": prefix, "page_group": f"group {i % 3}"}
            for i, prefix in enumerate(prefixes)
        ],
    )


def _shard(offset_micros: int) -> str:
    return timestamp_at(offset_micros - 6 * HOUR).strftime("%Y%m%d")


def _generate_events(
    rng: _EdgeCaseRandom, num_page_loads: int, days: list[int]
) -> list[dict]:
    """Generate skewed events: about a third of the page loads belong to one visitor with a constant session ID."""
    rows = []
    for _ in range(num_page_loads):
        day = rng.choice(days)
        start_offset = day * DAY + rng.choice([0, 30, 60, 95, 23 * 60 + 45]) * MINUTE
        session_id = rng.mostly(
            day * 100_000 + rng.randrange(5) - 200_000, SKEWED_SESSION_ID, chance=1 / 3
        )
        visitor_id = (
            "monitor"
            if session_id == SKEWED_SESSION_ID
            else rng.mostly(f"v{session_id % 37}", "v1", *EDGE_CASE_TEXTS)
        )
        rows += _generate_page_load(rng, visitor_id, session_id, start_offset)
    rows += rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows


def _generate_page_load(
    rng: _EdgeCaseRandom, visitor_id: str | None, session_id: int, start_offset: int
) -> list[dict]:
    def sample_text(*choices: str) -> str | None:
        return rng.mostly(rng.choice(choices), *EDGE_CASE_TEXTS)

    page_load_id = rng.randrange(10**6)
    shared_columns = {
        "user_pseudo_id": visitor_id,
        "user_id": rng.mostly(None, "", *(f"account {i}" for i in range(25))),
        "batch_page_id": page_load_id,
        "device": {
            "category": sample_text("mobile", "desktop"),
            "operating_system": sample_text("one", "other"),
            "web_info": rng.mostly({"browser": sample_text("browser")}, None),
        },
        "geo": {"country": sample_text("Chile", "Japan")},
        "traffic_source": {
            "name": sample_text("spring"),
            "medium": sample_text("email", "Email"),
            "source": sample_text("news"),
        },
    }
    page_params = {
        "page_location": rng.mostly(rng.choice(PAGES), *EDGE_CASE_PAGES, chance=0.2),
        "page_referrer": rng.choice([*PAGES, *EDGE_CASE_PAGES]),
        "navigation_type": sample_text(
            "navigate", "back-forward", "back-forward-cache"
        ),
        "experiment_variant": rng.mostly(
            ("control", "light", "")[session_id % 37 % 3], "Control", chance=0.01
        ),
    }
    slowdown_factor = (
        3
        if shared_columns["geo"]["country"] == "Japan"
        and shared_columns["device"]["category"] == "mobile"
        else 1
    )
    rows = []
    for event_name in [
        *rng.sample(EVENT_NAMES, 8),
        *rng.choices(METRICS, k=2),
        rng.mostly("CLS", *RARE_EVENT_NAMES, chance=0.5),
    ]:
        event_offset = start_offset + rng.mostly(
            rng.choice([0, 0, 1, MINUTE]), 30 * MINUTE, DAY
        )
        good_threshold, poor_threshold = RAW_THRESHOLDS.get(event_name, (1.0, 2.0))
        metric_value = slowdown_factor * rng.choice(
            [
                good_threshold,
                poor_threshold,
                int(good_threshold) // 2,
                *(round(rng.uniform(0, good_threshold), 2),) * 4,
            ]
        )
        param_values = {
            "ga_session_id": rng.mostly(
                session_id, None, str(session_id), session_id + 1
            ),
            "metric_id": rng.mostly(
                (
                    f"{event_name}-{page_load_id}"
                    if event_name in RAW_THRESHOLDS
                    else None
                ),
                None,
                "",
                "shared",
            ),
            "metric_value": rng.mostly(metric_value, *EDGE_CASE_NUMBERS),
            "metric_delta": rng.mostly(metric_value, 0, math.nan),
            "session_engaged": rng.mostly("0", *ENGAGEMENT_VALUES),
            "debug_target": sample_text(
                "img", "div", "h1", "p" if start_offset < DAYS * DAY else "IMG"
            ),
            **page_params,
        }
        event_params = [
            param(*entry) for entry in param_values.items() if rng.random() > 0.03
        ]
        event_params += rng.mostly(
            [],
            [None],
            [param(None, 1)] * 2,
            [param(rng.choice(list(param_values)), "again")],
        )
        rng.shuffle(event_params)
        purchase = {
            "purchase_revenue": rng.choice([None, 0.1, 19.99, -5.0]),
            "transaction_id": sample_text("t1", "t2", None),
        }
        columns = {
            "event_timestamp": START_MICROS + event_offset,
            "event_params": rng.mostly(event_params, [], chance=0.02),
            "ecommerce": (
                purchase if event_name == "purchase" else rng.mostly({}, purchase)
            ),
            **shared_columns,
        }
        rows.append(
            {
                "event_date": rng.mostly(
                    _shard(event_offset),
                    _shard(event_offset + DAY),
                    "20240230",
                    "",
                    "a/b=c",
                    chance=0.02,
                ),
                "event_name": event_name,
                **{
                    column: rng.mostly(value, None, chance=0.03)
                    for column, value in columns.items()
                },
            }
        )
    return rows


def _generate_arrival_time(rng: _EdgeCaseRandom, row: dict):
    event_offset = (row["event_timestamp"] or START_MICROS + DAYS * DAY) - START_MICROS
    return timestamp_at(
        event_offset + rng.choice([-MINUTE, 0, 0, 1, 10 * MINUTE, HOUR, DAY, 3 * DAY])
    )


def _generate_deliveries(rng: _EdgeCaseRandom, rows: list[dict]) -> list[dict]:
    deliveries = [
        (_shard(5 * DAY), 0),
        (_shard(5 * DAY), 2),
        (_shard((DAYS + 1) * DAY), 1),
        ("a/b=c", 0),
        ("", 2),
    ]
    return [
        {**row, "delivered_at": timestamp_at((DAYS + delay_days) * DAY)}
        for shard, delay_days in deliveries
        for row in rows
        if row["event_date"] == shard and rng.random() < 0.7
    ]


def to_dump_format(value):
    """Convert an event to the JSON dump format: quote integers and non-finite floats, and omit null fields."""
    if isinstance(value, dict):
        return {
            key: to_dump_format(item) for key, item in value.items() if item is not None
        }
    if isinstance(value, list):
        return [to_dump_format(item) for item in value]
    is_quoted = isinstance(value, int) or (
        isinstance(value, float) and not math.isfinite(value)
    )
    return json.dumps(value) if is_quoted else value


def _generate_dump_lines(rng: _EdgeCaseRandom, rows: list[dict]) -> list[dict]:
    json_lines = [json.dumps(to_dump_format(row)) for row in rows]
    lines = [
        *(rng.mostly(line, line[:-1], line[:40]) for line in json_lines),
        *MALFORMED_LINES,
    ]
    return [
        {
            "line_id": line_id,
            "property_code": rng.choice(
                ["12", "012", "9" * 30, "X-1", "12\n", "١", ""]
            ),
            "shard_name": rng.choice(
                ["events_20240304", "events_intraday_20240305", "eventsX", "a/b"]
            ),
            "line": line,
        }
        for line_id, line in enumerate(lines)
    ]
