"""Append-only logs that streaming jobs write in every batch and query by time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from pagetempo.functions.times import HOUR, time_slot
from pagetempo.operators.filters import key_range_predicate
from pagetempo.sources.tables import VersionedTable

NUM_HOUR_PARTITIONS = 48


class HourlyLog:
    """A log partitioned by the hour of `timestamp_col`, so that a batch reads only the hours it needs.

    Hours are taken modulo `NUM_HOUR_PARTITIONS` to bound the partition count. Other hours in the same partition are
    skipped using file statistics.
    """

    def __init__(self, spark: SparkSession, root: str, timestamp_col: str):
        self._table = VersionedTable(
            spark,
            root,
            {"hours": pmod(col("hour"), lit(NUM_HOUR_PARTITIONS))},
            ["hour"],
        )
        self._instant = timestamp_col

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._table.append(
            df.withColumn("hour", time_slot(self._instant, HOUR)), batch_id=batch_id
        )

    def read(self, timestamps: DataFrame, like: DataFrame) -> DataFrame:
        """Read the hours covered by the single-column DataFrame `timestamps`. The result may include extra rows.

        If the log does not exist yet, return an empty DataFrame with the schema of `like`.
        """
        if not self._table.exists():
            return self._table.read(like=like)
        hours = timestamps.select(time_slot(timestamps.columns[0], HOUR).alias("hour"))
        return (
            self._table.read(self._table.partitions_of(hours))
            .filter(key_range_predicate(hours, "hour", 1))
            .drop("hour")
        )
