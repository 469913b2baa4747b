"""Ridge regression that separates a page's own effect on LCP from that of its visitors' devices and networks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, zeroifnull

from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import LoopCheckpointer, materialize

AUDIENCE_COLUMNS = ["country", "device_category"]
# Shrinks each effect towards 0, equivalent to adding this many pseudo-observations with no effect.
L2_PENALTY = 10
# Maximum absolute error of any effect compared with the exact solution.
TOLERANCE = 1e-8


def fit_page_audience_effects(measurements: DataFrame) -> DataFrame:
    """Estimate a `slowdown` factor for each page and each audience by ridge regression of log LCP on both.

    Given the audience effects, a page's effect is its regularized mean residual, so only the audience effects need
    a solver. All computation runs on data pre-aggregated to one row (cell) per page and audience.
    """
    loads = filter_not_null(measurements, "page_path").filter(
        (col("metric_name") == "LCP") & (col("metric_value") > 0)
    )
    cells = materialize(
        loads.groupBy("page_path", *AUDIENCE_COLUMNS).agg(
            count("*").alias("n"), avg(log("metric_value")).alias("level")
        )
    )
    (global_mean,) = cells.agg(
        zeroifnull(_weighted_sum(col("level")) / F.sum("n"))
    ).first()
    centered_log_lcp = col("level") - global_mean

    audiences = _solve_audience_effects(
        cells,
        _sum_audience_residuals(cells, centered_log_lcp).withColumnRenamed(
            "left", "residual"
        ),
    )
    pages = _fit_page_effects(
        join_lookup(
            cells, audiences.select(*AUDIENCE_COLUMNS, "effect"), AUDIENCE_COLUMNS
        ),
        centered_log_lcp - col("effect"),
    )
    effects = pages.withColumns(
        {"kind": lit("page"), "effect": col("page_effect")}
    ).unionByName(
        audiences.withColumn("kind", lit("audience")), allowMissingColumns=True
    )
    return effects.select(
        "kind",
        "page_path",
        *AUDIENCE_COLUMNS,
        "measurements",
        exp("effect").alias("slowdown")
    )


def _weighted_sum(value: Column) -> Column:
    return F.sum(col("n") * value)


def _fit_page_effects(cells: DataFrame, target: Column) -> DataFrame:
    """Estimate each page's effect as the regularized weighted mean of `target` over its cells."""
    measurement_count = F.sum("n")
    return cells.groupBy("page_path").agg(
        measurement_count.alias("measurements"),
        (_weighted_sum(target) / (measurement_count + L2_PENALTY)).alias("page_effect"),
    )


def _sum_audience_residuals(
    cells: DataFrame, target: Column, *passthrough_cols: str
) -> DataFrame:
    """Fit page effects to `target` and return each audience's weighted sum of residuals as `left`."""
    with_page_effects = join_lookup(
        cells, _fit_page_effects(cells, target).drop("measurements"), ["page_path"]
    )
    return with_page_effects.groupBy(*AUDIENCE_COLUMNS, *passthrough_cols).agg(
        F.sum("n").alias("measurements"),
        _weighted_sum(target - col("page_effect")).alias("left"),
    )


def _solve_audience_effects(
    cells: DataFrame, initial_residuals: DataFrame
) -> DataFrame:
    """Solve for the audience effects using the conjugate gradient method, preconditioned by audience size.

    Alternating least squares would converge slowly when a page has a single audience, as a translated page does.
    The vectors are stored as columns with one row per audience. Only the scalar aggregates needed for the next step
    are collected to the driver.
    """
    vector_cols = ["effect", "residual", "direction"]
    effect, residual, direction = map(col, vector_cols)
    matvec = col("left") + L2_PENALTY * direction
    precond = col("measurements") + L2_PENALTY
    checkpointer = LoopCheckpointer()
    state = checkpointer.store(
        initial_residuals.withColumns(
            {"effect": lit(0.0), "direction": residual / precond}
        )
    )
    while True:
        cells_with_state = join_lookup(
            cells, state.select(*AUDIENCE_COLUMNS, *vector_cols), AUDIENCE_COLUMNS
        )
        state = checkpointer.store(
            _sum_audience_residuals(cells_with_state, direction, *vector_cols)
        )
        products = [
            direction * matvec,
            residual * residual / precond,
            residual * matvec / precond,
            matvec * matvec / precond,
        ]
        curvature, residual_norm_sq, cross_term, matvec_norm_sq, max_precond = (
            state.agg(*map(F.sum, products), F.max(precond)).first()
        )
        if not curvature:
            return state
        step = residual_norm_sq / curvature
        next_residual_norm_sq = (
            residual_norm_sq - 2 * step * cross_term + step * step * matvec_norm_sq
        )
        state = state.withColumns(
            {"effect": effect + step * direction, "residual": residual - step * matvec}
        )
        if next_residual_norm_sq * max_precond <= (L2_PENALTY * TOLERANCE) ** 2:
            return state
        state = state.withColumn(
            "direction",
            residual / precond + next_residual_norm_sq / residual_norm_sq * direction,
        )


def page_audience_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the LCP slowdown factor of each page and each audience (country and device category)."""
    return fit_page_audience_effects(SiteData(spark, data_dir).measurements())
