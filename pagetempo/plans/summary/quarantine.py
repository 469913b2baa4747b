"""Publish the summary, quarantining events that would fail strict validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from pagetempo.operators.validation import find_invalid_events, extract_valid_reports
from pagetempo.plans.summary.rebuild import publish_reports
from pagetempo.schema import VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import table_by_shard
from pagetempo.sources.scratch import new_scratch_path


def publish_with_quarantine(
    events: DataFrame, target: str, quarantine_path: str
) -> DataFrame:
    """Quarantine invalid events in full with their `problems`, then publish the summary of the valid events.

    The quarantine is written first, so any event excluded from a published summary can be found there.
    Returns the contents of the quarantine table.
    """
    quarantine_table = table_by_shard(events.sparkSession, quarantine_path)
    quarantine_table.replace(find_invalid_events(events))
    publish_reports(extract_valid_reports(events), target)
    return quarantine_table.read()


def summary_input_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary and return one row per validation error of each quarantined event."""
    events = SiteData(spark, data_dir).daily_events()
    quarantined = publish_with_quarantine(
        events,
        new_scratch_path(spark, "summary"),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantined.select(
        "event_date", "event_timestamp", "event_name", VISITOR, inline("problems")
    )
