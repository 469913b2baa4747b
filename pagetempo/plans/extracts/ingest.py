"""Ingestion and deduplication of nested event shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, lit, zeroifnull

from pagetempo.functions.numbers import money_sum
from pagetempo.operators.events import flatten
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.sieves import split_duplicate_candidates
from pagetempo.site_data import SiteData
from pagetempo.sources.json_lines import ACCEPTED, parse_lines
from pagetempo.sources.layouts import table_by_property, table_by_shard
from pagetempo.sources.scratch import Workspace, new_scratch_path
from pagetempo.sources.tables import VersionedTable


class DumpStore:
    """A typed `events` table partitioned by property and shard, and a `quarantine` table for unparseable lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.events = table_by_property(spark, f"{root}/events")
        self.quarantine = table_by_property(spark, f"{root}/quarantine")

    def load(self, lines: DataFrame) -> None:
        """Write valid lines as events and quarantine the rest with their raw text and rejection reason.

        Loading is idempotent: a dump contains complete shards and overwrites their partitions.
        """
        lineage_columns = ["line_id", "property_code", "shard_name"]
        is_accepted = col("status") == ACCEPTED
        parsed = parse_lines(lines)
        partitions = self.events.partitions_of(parsed)
        self.quarantine.append(
            parsed.filter(~is_accepted).select(*lineage_columns, "status", "line"),
            drop=partitions,
        )
        self.events.append(
            parsed.filter(is_accepted).select(*lineage_columns, "event.*"),
            drop=partitions,
        )

    def outcomes(self) -> DataFrame:
        """Return the ingestion status of each line, with the main event fields for accepted lines."""
        events = self.events.read().withColumns(
            {
                "status": lit(ACCEPTED),
                "param_count": zeroifnull(array_size("event_params")),
            }
        )
        fields = (
            "event_name",
            "event_timestamp",
            "user_pseudo_id",
            "country",
            "param_count",
        )
        accepted = flatten(
            events, "line_id", "status", *fields, "ga_session_id", "metric_value"
        )
        return accepted.unionByName(
            self.quarantine.read().select("line_id", "status"), allowMissingColumns=True
        )


def export_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON dumps into typed shards and return each line's status: accepted or the rejection reason."""
    store = DumpStore(spark, new_scratch_path(spark, "dumps"))
    store.load(SiteData(spark, data_dir).export_lines())
    return store.outcomes()


def write_deduplicated_events(
    events: DataFrame, target_table: VersionedTable
) -> DataFrame:
    """Write the events with exact duplicates removed, and return row counts and revenue before and after.

    Only rows that may share a hash with another row are shuffled and compared. The rest are copied unchanged.
    """
    keys = ["event_date", "event_name"]

    def compute_totals(df: DataFrame, suffix: str) -> DataFrame:
        revenue = money_sum("ecommerce.purchase_revenue")
        return df.groupBy(*keys).agg(
            count("*").alias(f"rows_{suffix}"), revenue.alias(f"revenue_{suffix}")
        )

    with Workspace(events.sparkSession) as workspace:
        duplicate_candidates, unique_rows = split_duplicate_candidates(
            events, events.columns, workspace
        )
        target_table.replace(duplicate_candidates.distinct(), carried=unique_rows)
    comparison = join_lookup(
        compute_totals(events, "before"),
        compute_totals(target_table.read(), "after"),
        keys,
    )
    return comparison.select(
        *keys, "rows_before", "rows_after", "revenue_before", "revenue_after"
    )


def deduplicate_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily shards and report how much the duplicates inflated row counts and revenue."""
    target_table = table_by_shard(spark, new_scratch_path(spark, "shards"))
    return write_deduplicated_events(
        SiteData(spark, data_dir).daily_events(), target_table
    )
