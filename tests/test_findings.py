"""Test heuristic and statistical reports on synthetic data with a known ground truth."""

import random

import pytest

from pagetempo.functions.times import DAY
from pagetempo.plans.alerts.causes import alert_root_causes, explain_alerts
from pagetempo.plans.business.revenue import (
    estimate_speedup_gain,
    speedup_revenue_estimate,
)
from pagetempo.plans.pages.templates import learn_templates, url_template_discovery
from pagetempo.schema import RELEASE_SCHEMA
from tests.builders import (
    day,
    make_df,
    timestamp_at,
    make_measurement,
    measurements,
    thresholds,
)
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples

WORDS = "ash birch cedar elm fir larch maple oak pine rowan".split()


def test_templates_replace_ids_and_slugs_but_keep_static_routes(spark):
    expected = {
        f"https://shop.example/{word}": f"shop.example/{word}" for word in WORDS
    }
    expected |= {
        f"https://shop.example/p/{a}/{b}{a}": "shop.example/p/{slug}/{slug}"
        for a in WORDS
        for b in WORDS
    }
    expected |= {
        f"https://shop.example/by/{word}/all": "shop.example/by/{slug}/all"
        for word in WORDS
    }
    expected |= {
        f"https://blog.example/on-{word}": "blog.example/{slug}" for word in WORDS
    }
    expected |= {
        "https://shop.example/orders/17": "shop.example/orders/{id}",
        "http://SHOP.example/orders//0b9e1c52-77aa-4c1f-9d3e-5f6a7b8c9d0e/#top": "shop.example/orders/{id}",
        "https://shop.example/sale/oak-desk-1042": "shop.example/sale/{slug}",
        "https://shop.example/checkout/pay;state=1": "shop.example/checkout/pay",
        "https://shop.example/checkout/done": "shop.example/checkout/done",
        "https://shop.example": "shop.example",
        "about:blank/1": "about:blank/1",
    }
    pages = spark.createDataFrame(
        [(page, 1) for page in [*expected, *expected, None]],
        "page_path string, weight int",
    )
    assert to_sorted_tuples(learn_templates(pages)) == sorted(expected.items())


@pytest.mark.parametrize("volume", [1, 100])
def test_templates_keep_high_traffic_routes_despite_typos_and_replace_product_slugs(
    spark, volume
):
    routes = {
        f"https://shop.example/checkout/{step}": 1000 * volume
        for step in ("pay", "done", "express")
    }
    typo_urls = {
        f"https://shop.example/checkout/typo{i}x": 1 for i in range(100 * volume)
    }
    products = {
        f"https://shop.example/p/item{rank}x": 1000 * volume // rank
        for rank in range(1, 60)
    }
    traffic = spark.createDataFrame(
        (routes | typo_urls | products).items(), "page_path string, weight int"
    )
    templates = dict(learn_templates(traffic).collect())
    assert all(templates[page] == page.removeprefix("https://") for page in routes)
    assert {templates[page] for page in products} == {"shop.example/p/{slug}"}


def test_templates_account_for_every_page_and_measurement(spark, any_site):
    totals = (
        url_template_discovery(spark, any_site)
        .groupBy("metric_name")
        .sum("pages", "measurements")
    )
    sql = "SELECT metric_name, count(DISTINCT page_path) AS pages, count(page_path) AS n FROM $measurements GROUP BY 1"
    assert_same_rows(totals.toDF("metric_name", "pages", "n"), run_sql(any_site, sql))


@pytest.mark.parametrize(
    ("kind", "cause", "is_hit"),
    [
        (
            "page",
            "https://a.example/1",
            lambda row: row["page_path"] == "https://a.example/1",
        ),
        ("country", "Peru", lambda row: row["country"] == "Peru"),
        ("release", "b.example 2.0 #2", lambda row: "b.example" in row["page_path"]),
    ],
    ids=["page", "country", "release"],
)
def test_injected_root_cause_ranks_first(spark, kind, cause, is_hit):
    rng, rows = random.Random(1), []
    for offset in range(0, 25 * DAY, DAY // 100):
        row = {
            "page_path": f"https://{rng.choice('ab')}.example/{rng.choice('12')}",
            "country": rng.choice(["Peru", "Chile", None]),
            "device_category": rng.choice(["mobile", "desktop"]),
            "debug_target": rng.choice(["img", "h1", ""]),
        }
        is_slow = rng.random() < (0.95 if offset >= 18 * DAY and is_hit(row) else 0.1)
        rows.append(make_measurement("LCP", 5.0 if is_slow else 1.0, offset, **row))
    release_rows = [
        (1, "a.example", timestamp_at(0), "1.0"),
        (2, "b.example", timestamp_at(18 * DAY), "2.0"),
        (3, "b", None, None),
    ]
    releases = make_df(
        spark,
        [dict(zip(RELEASE_SCHEMA.names, row)) for row in release_rows],
        RELEASE_SCHEMA,
    )
    causes = explain_alerts(measurements(spark, rows), thresholds(spark), releases)
    top_causes = causes.where("cause_rank = 1").collect()
    assert len(top_causes) > 1 and {
        (top.kind, top.cause, top.clear) for top in top_causes
    } == {(kind, cause, True)}
    assert all(top.explained_share == pytest.approx(1, abs=0.2) for top in top_causes)


def test_long_episode_keeps_causes_adds_new_ones_and_ignores_low_traffic_pages(spark):
    regression_start = {"first": 14, "second": 14, "third": 14, "later": 35}
    rows = [make_measurement("LCP", 9.0, 44 * DAY, page_path="tiny")] * 3
    for day_index in range(45):
        for page in [*regression_start, *WORDS[:4]]:
            num_slow = 9 if day_index >= regression_start.get(page, 99) else 1
            rows += [
                make_measurement(
                    "LCP", 5.0 if n < num_slow else 1.0, day_index * DAY, page_path=page
                )
                for n in range(10)
            ]
    causes = explain_alerts(
        measurements(spark, rows), thresholds(spark), make_df(spark, [], RELEASE_SCHEMA)
    ).collect()
    assert len({row.episode_start for row in causes}) == 1
    assert {row.cause for row in causes if row.run_date == day(35)} == {
        "first",
        "second",
        "third",
    }
    assert {row.cause for row in causes if row.run_date == day(45)} == set(
        regression_start
    )


def test_slow_audience_is_root_cause_only_if_its_traffic_grew(spark):
    rows = []
    for day_index in range(25):
        traffic = {
            "fast": (80, 1.0),
            "slow as ever": (15, 5.0),
            "slow and growing": (40 if day_index >= 18 else 2, 5.0),
        }
        for country, (count, seconds) in traffic.items():
            rows += [
                make_measurement("LCP", seconds, day_index * DAY, country=country)
            ] * count
    causes = explain_alerts(
        measurements(spark, rows), thresholds(spark), make_df(spark, [], RELEASE_SCHEMA)
    )
    assert set(to_sorted_tuples(causes, "cause")) == {("slow and growing",)}


def test_every_alert_has_one_to_five_ranked_causes(spark, any_site):
    causes = alert_root_causes(spark, any_site)
    alerts = run_sql(
        any_site, "SELECT run_date, metric_name, p75 FROM $threshold_alerts WHERE alert"
    )
    assert_same_rows(causes.select(alerts.column_names).distinct(), alerts)
    for _, ranks in causes.toPandas().groupby(["run_date", "metric_name"]).cause_rank:
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 5


def test_speedup_estimate_controls_for_audience_confounding(spark):
    strata = [
        ("no effect", "mobile", True, 4000, 0.01),
        ("no effect", "mobile", False, 1000, 0.01),
        ("no effect", "desktop", True, 1000, 0.1),
        ("no effect", "desktop", False, 4000, 0.1),
        ("effect", None, True, 5000, 0.02),
        ("effect", None, False, 5000, 0.06),
        ("always slow", "tv", True, 100, 0.05),
        ("always fast", "desktop", False, 100, 0.05),
    ]
    rows = [
        (
            group,
            "New user",
            device,
            "email",
            is_slow,
            int(i < size * rate),
            50.0 * (i < size * rate),
        )
        for group, device, is_slow, size, rate in strata
        for i in range(size)
    ]
    columns = [
        "page_group",
        "user_type",
        "device_category",
        "traffic_medium",
        "slow",
        "orders",
        "revenue",
    ]
    gains = {
        row.page_group: row
        for row in estimate_speedup_gain(spark.createDataFrame(rows, columns)).collect()
    }
    effect = gains.pop("effect")
    assert (effect.extra_orders, effect.revenue_gain) == pytest.approx(
        (200, 10_000), rel=0.01
    )
    assert 7000 < effect.gain_low < 9000 and 11_000 < effect.gain_high < 13_000
    assert [row.revenue_gain for row in gains.values()] == pytest.approx(
        [0, 0, 0], abs=1e-6
    )
    assert gains["always slow"].comparable_share == 0


def make_sessions(spark, strata: list[tuple]):
    """Expand (page group, device, slow, sessions, buyers) tuples into session rows, with revenue of 50 per order."""
    counts = spark.createDataFrame(
        strata, ["page_group", "device_category", "slow", "size", "buyers"]
    )
    audience = "'New user' AS user_type", "'email' AS traffic_medium"
    outcome = "int(number <= buyers) AS orders", "50D * orders AS revenue"
    return counts.selectExpr("*", "explode(sequence(1, size)) AS number").selectExpr(
        "*", *audience, *outcome
    )


def test_gain_interval_includes_zero_for_small_group_without_orders(spark):
    strata = [("big", "tv", False, 5000, 300), ("big", "tv", True, 5000, 100)]
    strata += [("thin", "tv", is_slow, 100, 0) for is_slow in (False, True)]
    small_group = (
        estimate_speedup_gain(make_sessions(spark, strata))
        .where("page_group = 'thin'")
        .first()
    )
    assert small_group.gain_low < 0 < small_group.revenue_gain


@pytest.mark.parametrize("spread", [0.0, 0.03, 0.1])
def test_gain_intervals_have_about_95_percent_coverage(spark, spread):
    rng, strata, true_gains = random.Random(1), [], {}
    for group in map(str, range(400)):
        effect, size = 0.05 + rng.uniform(-spread, spread), rng.choice([20, 100, 500])
        true_gains[group] = 2 * size * effect * 50
        for device, base_rate in {"mobile": 0.06, "desktop": 0.1}.items():
            for is_slow, probability in {
                True: base_rate,
                False: base_rate + effect,
            }.items():
                strata.append(
                    (
                        group,
                        device,
                        is_slow,
                        size,
                        sum(rng.random() < probability for _ in range(size)),
                    )
                )
    gains = estimate_speedup_gain(make_sessions(spark, strata)).collect()
    assert (
        0.92
        <= sum(
            row.gain_low <= true_gains[row.page_group] <= row.gain_high for row in gains
        )
        / 400
        <= 0.99
    )


def test_speedup_estimate_counts_each_landing_once(spark, any_site):
    totals = (
        speedup_revenue_estimate(spark, any_site)
        .groupBy()
        .sum("sessions", "slow_sessions")
    )
    sql = """
        SELECT count(*) AS sessions, count(*) FILTER (landing <> 'good') AS slow
        FROM (
            SELECT first(rating ORDER BY event_timestamp, metric_value) AS landing
            FROM $rated_measurements WHERE metric_name = 'LCP' GROUP BY ga_session_id
        )
    """
    assert_same_rows(totals.toDF("sessions", "slow"), run_sql(any_site, sql))
