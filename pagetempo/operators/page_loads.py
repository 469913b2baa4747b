"""Page loads: events grouped by visitor and `batch_page_id`, regardless of event name, session or shard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from pagetempo.functions.metrics import worst_value
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.schema import METRICS, VISITOR

PAGE_LOAD_KEY = (VISITOR, "batch_page_id")


def page_loads(
    events: DataFrame, *attributes: str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per page load: its key, `started_at`, the attributes, `lcp`, `fid`, `cls`, `inp` and `ttfb`.

    Attributes take the minimum over the load's events; metrics take the largest finite value, in summary units.
    `extra` holds additional aggregates over the events' `event_name` and `metric_value`.
    """
    flattened = flatten(
        filter_not_null(events, *PAGE_LOAD_KEY),
        *PAGE_LOAD_KEY,
        "event_name",
        "event_time",
        "metric_value",
        *attributes,
    )
    # Group by the load ID first: it is a high-cardinality numeric sort key, whereas a busy visitor's rows all tie.
    loads = flattened.groupBy(*reversed(PAGE_LOAD_KEY)).agg(
        F.min("event_time").alias("started_at"),
        *(F.min(name).alias(name) for name in attributes),
        *(worst_value(metric).alias(metric.lower()) for metric in METRICS),
        *extra,
    )
    return loads.select(*PAGE_LOAD_KEY, *loads.columns[len(PAGE_LOAD_KEY) :])


def explode_metrics(metrics: Sequence[str]) -> Column:
    """Unpivot a page load into one row of `metric_name` and nullable `metric_value` per metric."""
    pairs = [
        struct(lit(name).alias("metric_name"), col(name.lower()).alias("metric_value"))
        for name in metrics
    ]
    return inline(array(*pairs))
