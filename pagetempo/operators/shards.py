"""Shard selection by date, without shuffling the events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull

from pagetempo.operators.joins import join_lookup
from pagetempo.schema import EVENT_SCHEMA
from pagetempo.sources.scratch import materialize

# More than ten years of daily shards.
MAX_LISTED_SHARDS = 4000


def filter_by_shard_dates(
    events: DataFrame, reference: DataFrame, present: bool = True
) -> DataFrame:
    """Keep events whose shard date appears in `reference`, or is absent from it if `present=False`.

    Uses a null-safe semi or anti join. With at most `MAX_LISTED_SHARDS` dates, they are broadcast and also pushed
    down to the scan as a filter so that it can skip files.
    """
    dates = materialize(reference.select("event_date").distinct())
    date_values = [date for (date,) in dates.dropna().take(MAX_LISTED_SHARDS + 1)]
    if len(date_values) <= MAX_LISTED_SHARDS:
        in_reference = col("event_date").isin(date_values)
        events = events.filter(
            (in_reference if present else ~in_reference) | isnull("event_date")
        )
        dates = broadcast(dates)
    return join_lookup(events, dates, dates.columns, "semi" if present else "anti")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the events of each shard date's latest delivery. The lookup is materialized so Spark knows its size."""
    latest = materialize(
        deliveries.groupBy("event_date").agg(
            F.max("delivered_at").alias("delivered_at")
        )
    )
    return join_lookup(deliveries, latest, latest.columns, "semi").select(
        *EVENT_SCHEMA.names
    )


def union_with_fallback_shards(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
    """Union all `preferred` events with the `fallback` events for shard dates missing from `preferred`."""
    fallback_only = filter_by_shard_dates(fallback, preferred, present=False)
    return preferred.select(*EVENT_SCHEMA.names).unionByName(
        fallback_only.select(*EVENT_SCHEMA.names)
    )
