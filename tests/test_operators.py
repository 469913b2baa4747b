"""Test the distributed operators against brute-force reference implementations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros

from pagetempo.functions.numbers import floor_divide
from pagetempo.operators.graphs import connected_components, page_rank
from pagetempo.operators.joins import join_lookup, with_group_totals
from pagetempo.operators.ordered import (
    with_preceding_maxima,
    with_lag,
    with_preceding_sums,
    with_rolling_aggregates,
)
from pagetempo.operators.percentiles import (
    percentiles,
    rolling_percentile,
    value_counts,
)
from tests.brute_force import exact_page_rank, exact_percentile
from tests.builders import day
from tests.compare import to_sorted_tuples

EXTREME_FLOATS = [
    0.0,
    -0.0,
    5e-324,
    -5e-324,
    1.7e308,
    -1.7e308,
    1.0,
    math.nextafter(1.0, 0),
    math.nextafter(1.0, 2),
]


def random_edge_case_float(rng: random.Random) -> float:
    return rng.choice(
        [
            rng.choice(EXTREME_FLOATS),
            rng.gauss(0, 100),
            2 + rng.random() / 1e6,
            float(rng.randrange(4)),
        ]
    )


def test_percentiles_match_nearest_rank(spark):
    rng = random.Random(1)
    percents = [1, 25, 50, 75, 99, 100]
    sizes = {None: 7, "": 1, "two": 2, "four": 4, "twenty": 20, "many": 3000}
    groups = {
        key: [random_edge_case_float(rng) for _ in range(size)]
        for key, size in sizes.items()
    } | {"equal": [3.0] * 50}
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("only null", None)]
    result_df = percentiles(
        spark.createDataFrame(rows, "key string, metric_value double"),
        ["key"],
        percents,
    )
    assert {key: stats for key, *stats in result_df.collect()} == {
        key: [len(values), *(exact_percentile(values, percent) for percent in percents)]
        for key, values in groups.items()
    }


def test_weighted_percentiles_are_exact_for_large_weights(spark):
    rows = [
        ("a", 1.0, 3 * 10**15),
        ("a", 2.0, 10**15),
        ("b", 1.0, 3 * 10**15),
        ("b", 2.0, 10**15 + 1),
    ]
    counts_df = spark.createDataFrame(
        rows, "key string, metric_value double, weight long"
    )
    assert to_sorted_tuples(
        percentiles(counts_df, ["key"], weighted=True), "key", "p75"
    ) == [("a", 1.0), ("b", 2.0)]


def test_rolling_percentile_includes_all_days_in_window(spark):
    rng, windows = random.Random(2), defaultdict(list)
    rows = [
        (
            rng.choice([None, "a"]),
            rng.choice([0, 1, 2, 4, 12]),
            random_edge_case_float(rng),
        )
        for _ in range(600)
    ]
    for key, day_index, value in rows:
        for offset in range(3):
            windows[key, day(day_index + offset)].append(value)
    df = spark.createDataFrame(
        [(k, day(n), v) for k, n, v in rows],
        "key string, day date, metric_value double",
    )
    result_df = rolling_percentile(value_counts(df, ["key", "day"]), ["key"], days=3)
    assert {
        (row.key, row.day): (row.measurements, row.p75) for row in result_df.collect()
    } == {
        window: (len(values), exact_percentile(values, 75))
        for window, values in windows.items()
    }


@pytest.fixture(scope="module")
def series(spark):
    """Return sorted rows and a DataFrame with two large groups and a single-row group, each with unique positions."""
    rng = random.Random(3)
    sizes = {"a": 150, "b": 30, "c": 1}
    rows = [
        (key, at, rng.randrange(-9, 99))
        for key, n in sizes.items()
        for at in rng.sample(range(-400, 400), n)
    ]
    return sorted(rows), spark.createDataFrame(rows, "key string, at long, amount long")


def get_amounts_in_range(rows, key, start, end) -> list[int]:
    return [
        amount for row_key, at, amount in rows if row_key == key and start <= at <= end
    ]


@pytest.mark.parametrize("width", [1, 16, 10_000])
def test_running_aggregates_and_lag_are_independent_of_block_width(series, width):
    rows, df = series
    block = floor_divide(col("at"), width)
    df = with_preceding_sums(df, ["key"], "at", block, {"total": "amount"})
    df = with_preceding_maxima(df, ["key"], "at", block, {"largest": "amount"})
    df = with_lag(df, ["key"], ["at"], block, "amount", "previous")
    preceding_amounts = {
        (key, at): get_amounts_in_range(rows, key, -math.inf, at - 1)
        for key, at, _ in rows
    }
    assert to_sorted_tuples(df, "key", "at", "total", "largest", "previous") == [
        (
            *row,
            sum(amounts),
            max(amounts, default=None),
            amounts[-1] if amounts else None,
        )
        for row, amounts in preceding_amounts.items()
    ]


@pytest.mark.parametrize("span", [60, 300, 60_000])
def test_rolling_aggregates_include_both_window_bounds(series, span):
    rows, df = series
    timestamped_df = df.withColumns(
        {"time": timestamp_micros("at"), "peak": col("amount")}
    )
    result_df = with_rolling_aggregates(
        timestamped_df, ["key"], "time", span, sums=["amount"], maxima=["peak"]
    )
    frames = {
        (key, at): get_amounts_in_range(rows, key, at - span, at) for key, at, _ in rows
    }
    assert to_sorted_tuples(result_df, "key", "at", "amount", "peak") == [
        (*row, sum(xs), max(xs)) for row, xs in frames.items()
    ]


def test_group_totals_are_added_to_every_row(series):
    rows, df = series
    result_df = with_group_totals(df, ["key"], total=(F.sum, col("amount")))
    assert to_sorted_tuples(result_df) == [
        (*row, sum(get_amounts_in_range(rows, row[0], -math.inf, math.inf)))
        for row in rows
    ]


def test_join_lookup_is_null_safe_and_distinguishes_empty_strings(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, found int")
    assert to_sorted_tuples(join_lookup(df, lookup_df, ["key"], "left")) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:399]
    isolated = nodes[399]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    result_df = connected_components(
        spark.createDataFrame(
            [*edges, *edges[:9], (isolated, isolated)], "a long, b long"
        )
    )
    assert to_sorted_tuples(result_df) == sorted(
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    )


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(0, 1, 1), (1, 0, 1), (2, 0, 5), (2, 3, 1)],
        [(node, node + 1, 1) for node in range(7)],
    ],
    ids=["no links", "trap and dead end", "chain"],
)
def test_page_rank_matches_stationary_distribution(spark, links):
    edges_df = spark.createDataFrame(links, "source long, target long, weight long")
    result_df = page_rank(spark.range(8).toDF("node"), edges_df)
    np.testing.assert_allclose(
        [rank for _, rank in to_sorted_tuples(result_df)],
        exact_page_rank(range(8), links),
        rtol=1e-7,
    )
