"""Units, ratings and labels of page-performance metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from pagetempo.functions.numbers import is_finite
from pagetempo.schema import ENGAGED, NEW_USER, NOT_ENGAGED, RETURNING_USER

RATINGS = ("good", "needs_improvement", "poor")
# The p75 meets a threshold if and only if at least this share of the values does.
PASSING_SHARE = 0.75


def to_summary_units(metric_name: Column, value: Column) -> Column:
    """Convert LCP from milliseconds, as reported by browsers, to the seconds used by dashboards and thresholds."""
    return when(metric_name == "LCP", value / 1000).otherwise(value)


def max_metric_value(metric_name: str) -> Column:
    """Aggregate flattened events to the metric's maximum finite value, in its raw units."""
    return F.max(
        when(
            (col("event_name") == metric_name) & is_finite("metric_value"),
            col("metric_value"),
        )
    )


def worst_value(metric_name: str) -> Column:
    """Return `max_metric_value` converted to summary units."""
    return to_summary_units(lit(metric_name), max_metric_value(metric_name))


def rating(value_col: str) -> Column:
    """Rate a column against the row's `good_max` and `poor_above` thresholds. Boundary values get the better rating."""
    return (
        when(col(value_col) <= col("good_max"), "good")
        .when(col(value_col) > col("poor_above"), "poor")
        .when(col(value_col) <= col("poor_above"), "needs_improvement")
    )


def rating_counts(value_col: str) -> list[Column]:
    """Return one count aggregate per rating, aliased to the rating name."""
    return [count_if(rating(value_col) == name).alias(name) for name in RATINGS]


def user_type(is_new: Column) -> Column:
    return when(is_new, NEW_USER).otherwise(RETURNING_USER)


def engagement_label(is_engaged: Column) -> Column:
    return when(is_engaged, ENGAGED).otherwise(NOT_ENGAGED)
