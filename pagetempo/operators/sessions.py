"""Session-level aggregates: landing page loads, orders and revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from pagetempo.functions.metrics import rating
from pagetempo.functions.numbers import money_sum
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import with_thresholds
from pagetempo.operators.measurements import earliest_lcp
from pagetempo.operators.summary import build_session_groups, session_label_aggregates
from pagetempo.schema import SESSION


def get_session_landings(
    events: DataFrame, *dimensions: str, extra: tuple[Column, ...] = ()
) -> DataFrame:
    """Return one row per session with LCP: its labels, and the `lcp` and `dimensions` of its first LCP measurement.

    `extra` holds additional aggregates over the session's groups.
    """
    landing = earliest_lcp(*dimensions).alias("landing")
    sessions = (
        build_session_groups(events)
        .groupBy(SESSION)
        .agg(*session_label_aggregates(), *extra, landing)
    )
    return (
        filter_not_null(sessions, "landing")
        .select("*", "landing.*")
        .drop("landing", "event_timestamp")
    )


def with_lcp_rating(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add a `rating` for the `lcp` column. The result is empty if the site has no LCP thresholds."""
    joined = with_thresholds(
        df.withColumn("metric_name", when(col("lcp").isNotNull(), "LCP")), thresholds
    )
    return joined.select(*df.columns, rating("lcp").alias("rating"))


def aggregate_session_orders(events: DataFrame) -> DataFrame:
    """Return the number of `orders` and the `revenue` for each session with a purchase.

    Purchase events can fire more than once. They are deduplicated by transaction ID, or by timestamp if the ID is
    missing, keeping the largest amount for each order.
    """
    purchases = flatten(
        events,
        SESSION,
        "transaction_id",
        "event_timestamp",
        "purchase_revenue",
        named=["purchase"],
    )
    fallback_key = when(col("transaction_id").isNull(), col("event_timestamp"))
    return (
        filter_not_null(purchases, SESSION)
        .groupBy(SESSION, "transaction_id", fallback_key)
        .agg(zeroifnull(F.max("purchase_revenue")).alias("worth"))
        .groupBy(SESSION)
        .agg(count("*").alias("orders"), money_sum("worth").alias("revenue"))
    )


def with_orders(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Add `orders` and `revenue`, both 0 without a purchase, to a table with one or a few rows per session."""
    joined = sessions.join(aggregate_session_orders(events), [SESSION], "left")
    return joined.withColumns(
        {name: zeroifnull(name) for name in ("orders", "revenue")}
    )
