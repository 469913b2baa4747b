"""Logistic regression of purchase conversion on landing page speed."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    log2,
    struct,
    zeroifnull,
)

from pagetempo.functions.numbers import clamp
from pagetempo.operators.measurements import is_valid_measurement
from pagetempo.operators.sessions import get_session_landings, with_orders
from pagetempo.operators.summary import is_metric_group
from pagetempo.schema import NEW_USER
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

TERMS = ("intercept", "log2_lcp", "mobile", "new_user")
# LCP bounds in seconds. Values outside this range are treated as measurement errors and clamped.
SHORTEST_LCP, LONGEST_LCP = 0.1, 30.0
# Newton's method converges quadratically, so the error remaining after a step this small is negligible.
STEP_TOLERANCE = 1e-6


def build_purchase_examples(events: DataFrame) -> DataFrame:
    """Count sessions with an LCP (`trials`) and those that converted (`successes`) per combination of term values."""
    on_mobile = bool_or(
        is_metric_group()
        & is_valid_measurement()
        & col("device_category").eqNullSafe("mobile")
    )
    sessions = with_orders(
        get_session_landings(events, extra=(on_mobile.alias("on_mobile"),)), events
    )
    term_exprs = (
        lit(1),
        log2(clamp(col("lcp"), SHORTEST_LCP, LONGEST_LCP)),
        col("on_mobile"),
        col("user_type") == NEW_USER,
    )
    return sessions.groupBy(
        *(expr.cast("double").alias(term) for term, expr in zip(TERMS, term_exprs))
    ).agg(count("*").alias("trials"), count_if(col("orders") > 0).alias("successes"))


def fit_logistic(examples: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its coefficients.

    The objective is the summed log loss plus half the sum of squared coefficients. MLlib does not regularize the
    intercept, so it has no finite solution when there are no purchases. This uses Newton's method instead, with one
    aggregation per iteration, and halves any step that would increase the loss.
    """
    coefficients = np.zeros(len(terms))
    loss, step = _compute_loss_and_newton_step(examples, terms, coefficients)
    while np.abs(step).max() > STEP_TOLERANCE:
        next_loss, next_step = _compute_loss_and_newton_step(
            examples, terms, coefficients + step
        )
        if next_loss <= loss or math.isclose(next_loss, loss):
            coefficients = coefficients + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
    return coefficients + step


def _compute_loss_and_newton_step(
    examples: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray]:
    trials, successes, logit, probability = map(
        col, ("trials", "successes", "score", "chance")
    )
    scored = examples.withColumn(
        "score", sum(col(term) * float(c) for term, c in zip(terms, coefficients))
    )
    scored = scored.withColumn("chance", 1 / (1 + exp(-logit)))
    loss = (
        trials * (greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit))))
        - successes * logit
    )
    residual = trials * probability - successes
    variance = trials * probability * (1 - probability)
    gradient_exprs = [residual * col(term) for term in terms]
    hessian_exprs = [variance * col(a) * col(b) for a in terms for b in terms]
    sums = np.array(
        [
            total or 0.0
            for total in scored.agg(
                *map(F.sum, [loss, *gradient_exprs, *hessian_exprs])
            ).first()
        ]
    )
    dim = len(terms)
    gradient = sums[1 : dim + 1] + coefficients
    hessian = sums[dim + 1 :].reshape(dim, dim) + np.eye(dim)
    return sums[0] + coefficients @ coefficients / 2, -np.linalg.solve(
        hessian, gradient
    )


def estimate_purchase_odds_ratios(events: DataFrame) -> DataFrame:
    """Estimate an `odds_ratio` per term. The ratio for `log2_lcp` is the effect of doubling landing page LCP."""
    examples = materialize(build_purchase_examples(events))
    odds_ratios = [
        struct(lit(term).alias("term"), lit(math.exp(coefficient)).alias("odds_ratio"))
        for term, coefficient in zip(TERMS, fit_logistic(examples, TERMS))
    ]
    totals = examples.agg(
        zeroifnull(F.sum("trials")).alias("sessions"),
        zeroifnull(F.sum("successes")).alias("buying_sessions"),
    )
    return totals.select(inline(array(*odds_ratios)), *totals.columns)


def conversion_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how purchase odds change when landing page LCP doubles, controlling for device and user type."""
    return estimate_purchase_odds_ratios(SiteData(spark, data_dir).daily_events())
