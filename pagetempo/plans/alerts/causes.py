"""Root cause analysis for alerts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pagetempo.functions.metrics import PASSING_SHARE
from pagetempo.functions.numbers import clamp
from pagetempo.functions.urls import null_if_empty
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup, with_thresholds
from pagetempo.operators.ordered import top_n_per_group
from pagetempo.plans.alerts.limits import CHECK_WINDOW_DAYS, CHECK_KEY, run_daily_checks
from pagetempo.plans.alerts.releases import with_active_release
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

BASELINE_DAYS = 14
WHOLE_SITE = "site"
DIMENSIONS = [
    "page",
    "element",
    "device",
    "country",
    "traffic_medium",
    "release",
    WHOLE_SITE,
]
# To be reported as a clear cause, a candidate needs this many measurements and this share of the excess, and its
# likelihood ratio must reach MIN_ODDS times the number of candidates tested (a multiple comparisons correction).
MIN_MEASUREMENTS = 10
MIN_EXPLAINED_SHARE = 0.1
MIN_ODDS = 20
# Pseudo-count used to smooth a candidate's baseline bad share toward the site-wide share.
PRIOR_MEASUREMENTS = 20


def explain_alerts(
    measurements: DataFrame,
    thresholds: DataFrame,
    releases: DataFrame,
    max_causes: int = 5,
) -> DataFrame:
    """Return up to `max_causes` candidate root causes per alert, ranked by strength of evidence.

    A candidate is a page, element, device category, country, traffic medium or release. Alerts on consecutive days
    form an episode. Each alert's one-week window is compared with a baseline of the two weeks before the episode's
    first window or, without baseline data, with the bad share the threshold allows. `excess_bad` is the candidate's
    part of the excess bad measurements, whether it regressed, is new and bad, or was always bad and gained traffic.

    `evidence` is the binomial log-likelihood ratio of the observed versus expected bad share. For equal excess it
    favors the narrower candidate, so "mobile" does not mask a single page that regressed.
    Candidates overlap, so `explained_share` does not sum to 1. An alert without a `clear` cause gets one row
    for its top candidate, or for the whole site if no candidate qualifies.
    """
    enriched = materialize(_with_candidate_causes(measurements, thresholds, releases))
    episode_start = F.max(when(col("newly_raised"), col("run_date")))
    alerts = materialize(
        run_daily_checks(enriched, thresholds)
        .filter("alert")
        .withColumn(
            "episode_start",
            episode_start.over(Window.partitionBy("metric_name").orderBy("run_date")),
        )
        .select(*CHECK_KEY, "p75", "good_max", "episode_start")
    )
    unpivoted = filter_not_null(
        enriched.unpivot(["metric_name", "day", "is_bad"], DIMENSIONS, "kind", "cause"),
        "cause",
    )
    candidates = materialize(_compare_periods(unpivoted, alerts))
    is_site = col("kind") == WHOLE_SITE
    totals = candidates.groupBy(*CHECK_KEY).agg(
        F.max(
            when(
                is_site,
                struct("measurements", "bad_measurements", "earlier", "earlier_bad"),
            )
        ).alias("total"),
        F.count("*").alias("tried"),
    )
    is_eligible = (col("measurements") >= MIN_MEASUREMENTS) & (
        col("explained_share") >= MIN_EXPLAINED_SHARE
    )
    eligible = _with_attribution(join_lookup(candidates, totals, CHECK_KEY)).filter(
        is_site | is_eligible
    )
    flagged = eligible.withColumn(
        "clear", ~is_site & (col("evidence") >= log(MIN_ODDS * col("tried")))
    )
    ranked = top_n_per_group(
        flagged,
        CHECK_KEY,
        [is_site, desc("evidence"), "kind", "cause"],
        max_causes,
        "cause_rank",
    )
    return join_lookup(
        ranked.filter("clear OR cause_rank = 1"), alerts, CHECK_KEY
    ).select(
        *alerts.columns,
        "cause_rank",
        "kind",
        "cause",
        "measurements",
        (col("bad_measurements") / col("measurements")).alias("bad_share"),
        try_divide("earlier_bad", "earlier").alias("earlier_bad_share"),
        "excess_bad",
        "explained_share",
        "evidence",
        "clear",
    )


def _with_candidate_causes(
    measurements: DataFrame, thresholds: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return each measurement with an `is_bad` flag and its candidate cause in each of the `DIMENSIONS`."""
    release_number = concat(lit("#"), "release_id")
    release_labels = releases.select(
        "release_id", concat_ws(" ", "host", "version", release_number).alias("release")
    )
    with_release = join_lookup(
        with_active_release(measurements, releases),
        release_labels,
        ["release_id"],
        "left",
    )
    return with_thresholds(with_release, thresholds, "left").select(
        "metric_name",
        "day",
        "metric_value",
        (col("metric_value") > col("good_max")).alias("is_bad"),
        col("page_path").alias("page"),
        null_if_empty(col("debug_target")).alias("element"),
        col("device_category").alias("device"),
        "country",
        "traffic_medium",
        "release",
        lit("all traffic").alias(WHOLE_SITE),
    )


def _compare_periods(unpivoted: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count total and bad measurements per alert and candidate, in the check window and the pre-episode baseline.

    Candidates with no bad measurements in the check window are dropped.
    """
    in_check_window = col("age") <= CHECK_WINDOW_DAYS
    candidate_key = ["kind", "cause"]
    alert_offsets = alerts.withColumn(
        "age", explode(sequence(lit(1), lit(CHECK_WINDOW_DAYS + BASELINE_DAYS)))
    )
    day = date_sub(
        when(in_check_window, col("run_date")).otherwise(col("episode_start")), "age"
    )
    daily_counts = unpivoted.groupBy("metric_name", "day", *candidate_key).agg(
        F.count("*").alias("all"), count_if("is_bad").alias("bad")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        join_lookup(
            daily_counts,
            alert_offsets.select(*CHECK_KEY, "age", day.alias("day")),
            ["metric_name", "day"],
        )
        .groupBy(*CHECK_KEY, *candidate_key)
        .agg(
            sum_if("all", in_check_window).alias("measurements"),
            sum_if("bad", in_check_window).alias("bad_measurements"),
            sum_if("all", ~in_check_window).alias("earlier"),
            sum_if("bad", ~in_check_window).alias("earlier_bad"),
        )
        .filter(col("bad_measurements") > 0)
    )


def _with_attribution(candidates: DataFrame) -> DataFrame:
    """Add each candidate's `expected` bad count, `excess_bad`, `explained_share` and `evidence`.

    The expected count uses the candidate's own baseline bad share for traffic up to its baseline traffic share,
    and the site-wide bad share for any traffic beyond that.
    """
    count, bad_count, baseline_count, baseline_bad = map(
        col, ("measurements", "bad_measurements", "earlier", "earlier_bad")
    )
    total = col("total")
    # A pseudo-count of one at the allowed bad share handles a missing baseline and keeps the share away from 0 and 1.
    site_bad_share = (total.earlier_bad + (1 - PASSING_SHARE)) / (total.earlier + 1)
    candidate_bad_share = (baseline_bad + PRIOR_MEASUREMENTS * site_bad_share) / (
        baseline_count + PRIOR_MEASUREMENTS
    )
    candidate_bad_share = greatest(
        candidate_bad_share, baseline_bad / (baseline_count + 0.5)
    )
    existing_traffic = least(
        zeroifnull(try_divide(baseline_count, total.earlier)) * total.measurements,
        count,
    )
    expected_bad = (
        existing_traffic * candidate_bad_share
        + (count - existing_traffic) * site_bad_share
    )

    def log_likelihood_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    excess = bad_count - col("expected")
    total_excess = total.bad_measurements - total.measurements * site_bad_share
    log_ratio = log_likelihood_term(bad_count, col("expected")) + log_likelihood_term(
        count - bad_count, count - col("expected")
    )
    return candidates.withColumn("expected", expected_bad).withColumns(
        {
            "excess_bad": excess,
            "explained_share": when(
                total_excess > 0, clamp(excess / total_excess, 0, 1)
            ),
            "evidence": signum(excess) * log_ratio,
        }
    )


def alert_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pages, elements, audiences or releases most likely to have caused each alert."""
    site = SiteData(spark, data_dir)
    return explain_alerts(site.measurements(), site.thresholds(), site.releases())
