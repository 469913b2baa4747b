"""Revenue impact of slow pages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    nullifzero,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from pagetempo.functions.metrics import rating_counts
from pagetempo.functions.numbers import Z_SCORE_95, is_finite, money_sum, nearest_rank
from pagetempo.operators.joins import join_lookup, global_aggregate, with_thresholds
from pagetempo.operators.sessions import (
    get_session_landings,
    with_lcp_rating,
    with_orders,
)
from pagetempo.plans.pages.sections import assign_page_groups
from pagetempo.schema import SESSION
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

AUDIENCE_COLUMNS = ["user_type", "device_category", "traffic_medium"]
# A stratum with this weight (e.g. 100 fast and 100 slow sessions) is shrunk halfway toward its prior.
PRIOR_WEIGHT = 50
# A stratum with this many buyers has its variance floored at half the pooled variance of its audience.
PRIOR_BUYERS = 5


def compare_revenue_by_rating(
    measurements: DataFrame, events: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Compute conversion and revenue by metric and rating, rating each session by its p75 for the metric.

    The p75 value is never computed: the three rating counts determine which rating its rank falls in.
    """
    p75_rank = nearest_rank(col("good") + col("needs_improvement") + col("poor"), 75)
    rating = (
        when(p75_rank <= col("good"), "good")
        .when(p75_rank <= col("good") + col("needs_improvement"), "needs_improvement")
        .otherwise("poor")
    )
    session_ratings = (
        with_thresholds(measurements, thresholds)
        .groupBy(SESSION, "metric_name")
        .agg(*rating_counts("metric_value"))
    )
    session_count = count("*")
    buyer_count = count_if(col("orders") > 0)
    revenue = money_sum("revenue")
    return (
        with_orders(session_ratings, events)
        .groupBy("metric_name", rating.alias("rating"))
        .agg(
            session_count.alias("sessions"),
            buyer_count.alias("buying_sessions"),
            (buyer_count / session_count).alias("conversion_rate"),
            F.sum("orders").alias("orders"),
            revenue.alias("revenue"),
            (revenue / session_count).alias("revenue_per_session"),
        )
    )


def revenue_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion and revenue for sessions rated good, needs improvement and poor on each metric."""
    site = SiteData(spark, data_dir)
    return compare_revenue_by_rating(
        site.measurements(), site.daily_events(), site.thresholds()
    )


def estimate_speedup_gain(sessions: DataFrame) -> DataFrame:
    """Estimate the incremental orders and revenue for each `page_group` if its slow sessions had been fast.

    `sessions` must contain `page_group`, the `AUDIENCE_COLUMNS`, `slow`, `orders` and `revenue`. The comparison is
    stratified by page group and audience to control for confounding: mobile sessions, for example, are slower and
    also convert less. Sparse strata are shrunk toward the same audience in other page groups, and sparse audiences
    toward zero effect. `comparable_share` is the share of slow sessions whose stratum also has fast sessions.

    The 95% interval from `gain_low` to `gain_high` covers sampling error and shrinkage error, which grows with the
    observed heterogeneity between page groups. It does not account for confounders outside the audience columns.
    """
    is_slow, is_fast = col("slow"), ~col("slow")

    def mean_difference(outcome: str) -> Column:
        return avg(when(is_fast, col(outcome))) - avg(when(is_slow, col(outcome)))

    weight = count_if(is_fast) * (count_if(is_slow) / count("*"))
    strata = sessions.groupBy("page_group", *AUDIENCE_COLUMNS).agg(
        count("*").alias("sessions"),
        count_if(is_slow).alias("slow_sessions"),
        money_sum("revenue").alias("revenue"),
        weight.alias("weight"),
        zeroifnull(weight * mean_difference("orders")).alias("orders_gap"),
        zeroifnull(weight * mean_difference("revenue")).alias("revenue_gap"),
        zeroifnull(var_pop("revenue")).alias("own_variance"),
        count_if(col("orders") > 0).alias("buyers"),
    )
    pooling_factor = PRIOR_WEIGHT / (_sum_over_audience("weight") + PRIOR_WEIGHT)
    scale = col("slow_sessions") / (col("weight") + PRIOR_WEIGHT)
    gains = _add_variance_estimates(materialize(strata)).withColumns(
        {
            "extra_orders": scale
            * (col("orders_gap") + pooling_factor * _sum_over_audience("orders_gap")),
            "gain": scale
            * (col("revenue_gap") + pooling_factor * _sum_over_audience("revenue_gap")),
            "variance": scale**2
            * (
                col("gap_variance") * (1 + 2 * pooling_factor)
                + pooling_factor**2 * _sum_over_audience("gap_variance")
            ),
            "leaning_error": scale * pooling_factor * sqrt("misfit"),
        }
    )
    comparable_count = F.sum(when(col("weight") > 0, col("slow_sessions")).otherwise(0))
    # A page group tends to deviate similarly in all audiences, so treat its shrinkage errors as fully correlated.
    margin = Z_SCORE_95 * sqrt(F.sum("variance") + F.sum("leaning_error") ** 2)
    return gains.groupBy("page_group").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("slow_sessions").alias("slow_sessions"),
        try_divide(comparable_count, F.sum("slow_sessions")).alias("comparable_share"),
        money_sum("revenue").alias("revenue"),
        F.sum("extra_orders").alias("extra_orders"),
        F.sum("gain").alias("revenue_gain"),
        (F.sum("gain") - margin).alias("gain_low"),
        (F.sum("gain") + margin).alias("gain_high"),
    )


def _sum_over_audience(column: Column | str) -> Column:
    """Sum `column` over a window partitioned by audience. Each partition has one row per page group."""
    return F.sum(column).over(Window.partitionBy(*AUDIENCE_COLUMNS))


def _add_variance_estimates(strata: DataFrame) -> DataFrame:
    """Add each weighted effect's sampling variance (`gap_variance`) and its prior's expected squared bias (`misfit`).

    The variance of true effects between page groups uses the DerSimonian-Laird moment estimator. It is inflated by
    one standard error, since a few sparse groups may show no heterogeneity by chance.
    """
    weight = col("weight")
    session_count = col("sessions")
    stratum_variance = col("own_variance")
    global_variance = global_aggregate(
        strata, F.sum(stratum_variance * session_count) / F.sum(session_count)
    )
    pooled_variance = coalesce(
        nullifzero(
            _sum_over_audience(stratum_variance * session_count)
            / _sum_over_audience(session_count)
        ),
        global_variance,
    )
    strata_stats = strata.withColumns(
        {
            "noise": greatest(
                stratum_variance,
                pooled_variance * PRIOR_BUYERS / (PRIOR_BUYERS + col("buyers")),
            ),
            "freedom": when(weight > 0, 1 - weight / _sum_over_audience(weight)),
            "residual": try_divide("revenue_gap", weight)
            - try_divide(_sum_over_audience("revenue_gap"), _sum_over_audience(weight)),
        }
    )
    deviations = strata_stats.groupBy("page_group").agg(
        F.sum(weight * col("residual")).alias("deviation"),
        F.sum(weight * col("freedom")).alias("leverage"),
        nullifzero(F.sum(weight * col("freedom") * col("noise"))).alias("by_chance"),
    )
    group_count = count("by_chance")
    sampling_variance = col("by_chance")
    excess_dispersion = greatest(
        F.sum(col("deviation") ** 2 / sampling_variance) - group_count, lit(0.0)
    )
    between_group_variance = global_aggregate(
        deviations,
        (excess_dispersion + sqrt(2 * group_count))
        / F.sum(col("leverage") ** 2 / sampling_variance),
    )
    squared_effect = global_aggregate(
        strata, zeroifnull(try_divide(F.sum("revenue_gap"), F.sum(weight))) ** 2
    )
    heterogeneity_factor = (
        (_sum_over_audience(weight) - weight + PRIOR_WEIGHT) ** 2
        + _sum_over_audience(weight**2)
        - weight**2
    )
    squared_bias = (
        coalesce(between_group_variance, squared_effect) * heterogeneity_factor
        + squared_effect * PRIOR_WEIGHT**2
    )
    return strata_stats.withColumns(
        {"gap_variance": weight * col("noise"), "misfit": squared_bias}
    )


def get_landing_outcomes(
    events: DataFrame, rules: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return each session's audience, orders and landing page group, and whether its LCP missed the good threshold."""
    rated_landings = with_lcp_rating(
        get_session_landings(events, "page_path", "device_category", "traffic_medium"),
        thresholds,
    )
    sessions = materialize(
        with_orders(rated_landings, events).select(
            "page_path",
            *AUDIENCE_COLUMNS,
            (col("rating") != "good").alias("slow"),
            "orders",
            when(is_finite("revenue"), col("revenue")).alias("revenue"),
        )
    )
    return join_lookup(sessions, assign_page_groups(sessions, rules), ["page_path"])


def speedup_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page group's revenue gain if every session landing on it met the good LCP threshold."""
    site = SiteData(spark, data_dir)
    return estimate_speedup_gain(
        get_landing_outcomes(site.daily_events(), site.page_groups(), site.thresholds())
    )
