"""Test models against single-node reference solutions or held-out data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, desc, lit

from pagetempo.functions.times import DAY
from pagetempo.operators.page_loads import PAGE_LOAD_KEY
from pagetempo.plans.business.journeys import funnel_by_speed, compute_cohort_retention
from pagetempo.plans.models.clusters import (
    GOOD_SHARE_COLUMNS,
    cluster_profiles,
    page_profile_clusters,
)
from pagetempo.plans.models.conversion import (
    TERMS,
    conversion_speed_model,
    fit_logistic,
)
from pagetempo.plans.models.effects import (
    page_audience_effects,
    fit_page_audience_effects,
)
from pagetempo.plans.models.forecast import (
    backtest_forecast,
    daily_p75_forecast,
    forecast_series,
    next_week_forecast,
)
from pagetempo.plans.models.slow_loads import (
    label_slow_loads,
    score_latest_days,
    slow_load_classifier,
)
from pagetempo.plans.pages.navigation import page_fix_priority
from pagetempo.site_data import SiteData
from tests.brute_force import exact_page_rank
from tests.builders import (
    METRIC_THRESHOLDS,
    day,
    event,
    make_df,
    make_measurement,
    measurements,
    thresholds,
)
from tests.compare import assert_same_rows, to_records, run_sql, to_sorted_tuples


def assert_ridge_solution(effects, loads: list[dict]) -> None:
    terms = [
        (
            ("page", row["page_path"], None, None),
            ("audience", None, row["country"], row["device_category"]),
        )
        for row in loads
    ]
    names = list({term for pair in terms for term in pair})
    design = np.array([[name in pair for name in names] for pair in terms], dtype=float)
    log_lcp = np.log([row["metric_value"] for row in loads])
    solution = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(names)),
        design.T @ (log_lcp - log_lcp.mean()),
    )
    actual = {tuple(row[:4]): row[4:] for row in effects.collect()}
    assert actual.keys() == set(names)
    np.testing.assert_allclose(
        [actual[name] for name in names],
        np.c_[design.sum(axis=0), np.exp(solution)],
        rtol=1e-7,
    )


def test_page_and_audience_effects_match_ridge_solution(spark, any_site):
    sql = "SELECT * FROM $measurements WHERE metric_name = 'LCP' AND metric_value > 0 AND page_path IS NOT NULL"
    assert_ridge_solution(
        page_audience_effects(spark, any_site), to_records(run_sql(any_site, sql))
    )


def test_effects_converge_when_page_and_audience_are_collinear(spark):
    pages = {"de": (1.0, 3000), "fr": (2.0, 2000), "jp": (8.0, 500)}
    loads = [
        make_measurement(
            "LCP",
            seconds,
            page_path=f"/{country}",
            country=country,
            device_category=None,
        )
        for country, (seconds, count) in pages.items()
        for _ in range(count)
    ]
    assert_ridge_solution(fit_page_audience_effects(measurements(spark, loads)), loads)


def test_conversion_model_has_zero_regularized_loss_gradient(spark, any_site):
    sql = """
        SELECT 1 AS intercept,
            first(log2(least(greatest(metric_value, 0.1), 30)) ORDER BY event_timestamp, metric_value)
                FILTER (metric_name = 'LCP') AS log2_lcp,
            count(*) FILTER (device_category = 'mobile') > 0 AS mobile, user_type = 'New user' AS new_user,
            coalesce(ga_session_id IN (SELECT ga_session_id FROM $flat_events WHERE event_name = 'purchase'), false)
                AS bought
        FROM $measurements
        GROUP BY ga_session_id, user_type
        HAVING log2_lcp IS NOT NULL
    """
    sessions = run_sql(any_site, sql).to_pandas().astype(float)
    model = (
        conversion_speed_model(spark, any_site)
        .toPandas()
        .set_index("term")
        .loc[list(TERMS)]
    )
    design = sessions[list(TERMS)].to_numpy()
    coefficients = np.log(model.odds_ratio.to_numpy())
    gradient = (
        design.T @ (1 / (1 + np.exp(-design @ coefficients)) - sessions.bought)
        + coefficients
    )
    np.testing.assert_allclose(gradient, 0, atol=1e-8)
    assert set(zip(model.sessions, model.buying_sessions)) == {
        (len(sessions), sessions.bought.sum())
    }


def test_logistic_fit_stays_finite_under_perfect_separation(spark):
    rows = [(1.0, -3.0, 10**9, 10**9), (1.0, 4.0, 10**9, 0)]
    examples = spark.createDataFrame(
        rows, "one double, x double, trials long, successes long"
    )
    intercept, slope = fit_logistic(examples, ["one", "x"])
    assert 0 < intercept < 10 and -10 < slope < -3


def test_page_priority_equals_page_rank_times_bad_share(spark, any_site):
    views = to_records(
        run_sql(
            any_site,
            "SELECT * FROM $flat_events WHERE event_name = 'page_view' AND page_path <> ''",
        )
    )
    pages = sorted({view["page_path"] for view in views})
    transitions = [(view["referrer_path"], view["page_path"]) for view in views]
    edges = [
        (source, target, 1)
        for source, target in transitions
        if source in pages and source != target
    ]
    sql = "SELECT page_path, avg((rating <> 'good')::INT) AS share FROM $rated_measurements WHERE metric_name = 'LCP'"
    bad_shares = (
        run_sql(any_site, f"{sql} GROUP BY ALL")
        .to_pandas()
        .set_index("page_path")
        .share.reindex(pages)
    )

    actual = page_fix_priority(spark, any_site).toPandas().set_index("page_path")
    assert sorted(actual.index) == pages
    page_ranks = exact_page_rank(pages, edges)
    np.testing.assert_allclose(
        actual.loc[pages],
        np.c_[page_ranks, bad_shares, page_ranks * bad_shares],
        rtol=1e-7,
    )


def compute_roc_auc(scored: pd.DataFrame) -> float:
    n_pos = scored.slow.sum()
    return (
        (scored.slow_probability.rank()[scored.slow].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(scored) - n_pos)
    )


@pytest.mark.parametrize(
    ("site", "least_area"), [("shop", 0.62), ("large_shop", 0.73), ("odd_site", 0.5)]
)
def test_slow_load_classifier_meets_min_auc_on_held_out_days(
    spark, request, site, least_area
):
    site_dir = request.getfixturevalue(site)
    sql = """
        SELECT user_pseudo_id, batch_page_id, lcp > 2.5 AS slow FROM $page_loads
        WHERE lcp IS NOT NULL
        QUALIFY started_at::DATE > max(started_at::DATE) OVER () - 14
    """
    scored = slow_load_classifier(spark, site_dir)
    assert_same_rows(scored.drop("slow_probability"), run_sql(site_dir, sql))
    scored = scored.toPandas()
    assert (
        scored.slow_probability.between(0, 1).all()
        and compute_roc_auc(scored) >= least_area
    )


def test_scores_are_independent_of_held_out_labels_and_row_order(spark, shop, tmp_path):
    site = SiteData(spark, shop)
    loads = label_slow_loads(site.daily_events(), site.thresholds())
    scored = score_latest_days(loads, f"{tmp_path}/first")
    flipped_labels = scored.select(*PAGE_LOAD_KEY, (~col("slow")).alias("opposite"))
    altered = loads.join(flipped_labels, list(PAGE_LOAD_KEY), "left").withColumn(
        "slow", coalesce("opposite", "slow")
    )
    rescored = score_latest_days(altered.repartition(5), f"{tmp_path}/second")
    assert_same_rows(rescored.drop("slow"), scored.drop("slow"))


@pytest.mark.parametrize(
    "earlier_lcp", [None, 100, 9000], ids=["no history", "only fast", "only slow"]
)
def test_loads_are_scored_with_empty_or_single_class_training_data(
    spark, tmp_path, earlier_lcp
):
    events = [
        event("LCP", value=earlier_lcp, batch_page_id=1),
        event("LCP", value=5, at=20 * DAY, batch_page_id=2),
    ]
    loads = label_slow_loads(make_df(spark, events), thresholds(spark))
    (scored,) = score_latest_days(loads, f"{tmp_path}/model").collect()
    assert scored.batch_page_id == 2 and 0 <= scored.slow_probability <= 1


def test_loads_are_not_rated_without_lcp_threshold(spark, odd_site):
    events = SiteData(spark, odd_site).daily_events()
    cls_thresholds = thresholds(spark, {"CLS": METRIC_THRESHOLDS["CLS"]})
    assert (
        label_slow_loads(events, cls_thresholds).isEmpty()
        and funnel_by_speed(events, cls_thresholds).isEmpty()
    )
    assert set(
        to_sorted_tuples(compute_cohort_retention(events, cls_thresholds), "rating")
    ) == {("unmeasured",)}


def test_page_clusters_are_compact_converged_and_deterministic(spark, shop):
    sql = """
        WITH shares AS (
            SELECT page_path, metric_name AS name, avg((rating = 'good')::INT) AS share
            FROM $rated_measurements WHERE page_path IS NOT NULL AND name <> 'FID' GROUP BY ALL HAVING count(*) >= 5
        )
        SELECT page_path, max(share) FILTER (name = 'LCP') AS lcp_good, max(share) FILTER (name = 'CLS') AS cls_good,
            max(share) FILTER (name = 'INP') AS inp_good, max(share) FILTER (name = 'TTFB') AS ttfb_good
        FROM shares GROUP BY ALL HAVING count(*) = 4
    """
    clustered = page_profile_clusters(spark, shop)
    assert_same_rows(clustered.drop("cluster"), run_sql(shop, sql))
    assert_same_rows(
        cluster_profiles(clustered.drop("cluster").repartition(3)), clustered
    )

    pages = clustered.toPandas().set_index("page_path")
    points = pages.drop(columns="cluster").to_numpy()
    centroids = pages.groupby("cluster").mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), pages.cluster]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 0.001).all()
    assert (
        assigned_sq_distances.sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_cluster_count_matches_distinct_profile_count(spark, distinct):
    shares = [0.0] * 200 + [1.0, 0.999, 0.998][: distinct - 1]
    profiles = spark.createDataFrame(
        [(share, 1.0, 1.0, 1.0) for share in shares], list(GOOD_SHARE_COLUMNS.values())
    )
    assert {row.cluster for row in cluster_profiles(profiles).collect()} == set(
        range(distinct)
    )


def test_held_out_forecast_error_is_within_tolerance_of_baseline(spark, any_site):
    sql = """
        WITH daily AS (
            SELECT metric_name, device_category, day, quantile_disc(metric_value, 0.75) AS p75,
                max(day) OVER () - 7 AS origin
            FROM $measurements GROUP BY 1, 2, 3
        ), series AS (
            SELECT metric_name, device_category, origin, map(list(day), list(p75)) AS actual,
                list_sort((list(p75 ORDER BY day DESC) FILTER (day <= origin))[:28]) AS latest
            FROM daily GROUP BY 1, 2, 3
        )
        SELECT metric_name, device_category, day, actual[day] AS actual_p75, latest[(len(latest) + 1) // 2] AS baseline
        FROM (SELECT *, origin + unnest([1, 2, 3, 4, 5, 6, 7]) AS day FROM series WHERE len(latest) >= 14)
    """
    forecasts = daily_p75_forecast(spark, any_site)
    assert_same_rows(
        forecasts.drop("forecast", "forecast_low", "forecast_high"),
        run_sql(any_site, sql),
    )
    pdf = forecasts.toPandas()
    assert np.isfinite(pdf[["forecast_low", "forecast_high"]]).all(axis=None)
    assert pdf.forecast.between(pdf.forecast_low, pdf.forecast_high).all()
    pdf = pdf[pdf.actual_p75.notna() & (pdf.baseline > 0)]
    errors = (
        pdf[["forecast", "baseline"]]
        .sub(pdf.actual_p75, axis=0)
        .abs()
        .div(pdf.baseline, axis=0)
        .sum()
    )
    assert errors.forecast <= 1.25 * errors.baseline


def test_forecasts_capture_level_shift_and_weekly_seasonality_without_leakage(spark):
    rng = random.Random(1)
    signals = {
        "shifted": lambda n: 4.0 if n >= 20 else 2.0,
        "slow sundays": lambda n: 3.0 if n % 7 == 6 else 2.0,
    }
    rows = [
        (
            "LCP",
            name,
            day(day_index),
            signal(day_index) + rng.gauss(0, 0.02) if day_index < 28 else 99.0,
        )
        for name, signal in signals.items()
        for day_index in range(35)
    ]
    daily = spark.createDataFrame(
        rows, "metric_name string, device_category string, day date, p75 double"
    )
    forecasts = to_sorted_tuples(
        forecast_series(daily, lit(day(27))), "device_category", "day", "forecast"
    )
    expected = [
        signal(day_index) for signal in signals.values() for day_index in range(28, 35)
    ]
    assert [value for _, _, value in forecasts] == pytest.approx(expected, abs=0.15)


def test_next_week_forecast_matches_later_backtest(spark, odd_site):
    history = (
        SiteData(spark, odd_site)
        .measurements()
        .select("metric_name", "device_category", "day", "metric_value")
    )
    latest_day = (
        history.groupBy("metric_name")
        .agg(F.max("day").alias("day"))
        .orderBy(desc("day"))
        .limit(1)
    )
    extended = history.unionByName(
        latest_day.withColumns({"day": date_add("day", 7), "metric_value": lit(1.0)}),
        allowMissingColumns=True,
    )
    forecasts = next_week_forecast(spark, odd_site)
    assert not forecasts.isEmpty()
    assert_same_rows(forecasts, backtest_forecast(extended).drop("actual_p75"))
