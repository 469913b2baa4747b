"""Base classes for streaming jobs: file ingestion, checkpointing and archive replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetempo.schema import INTRADAY_SCHEMA
from pagetempo.session import default_settings
from pagetempo.sources.scratch import Workspace

# Split a large backlog into micro-batches of about this size, so that progress is checkpointed regularly.
MAX_BATCH_BYTES = 256 * 2**30
# Without a watermark, state is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveJob(ABC):
    """A streaming job that stores its tables and checkpoint under `root`."""

    schema = INTRADAY_SCHEMA
    arrival_column = "received_at"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @abstractmethod
    def sink(self, events: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the events."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def follow(
        self,
        input_dir: str,
        every: str = "5 minutes",
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start a query that ingests new Parquet files from `input_dir` until it is stopped."""
        return self._start(
            self._writer(input_dir, batch_bytes).trigger(processingTime=every)
        )

    def catch_up(self, input_dir: str, batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Process the files added since the last run, then stop."""
        self._start(
            self._writer(input_dir, batch_bytes).trigger(availableNow=True)
        ).awaitTermination()

    def replay(self, archive: DataFrame, num_runs: int = 2) -> DataFrame:
        """Replay archived rows through a new job in arrival order, restarting between `num_runs` equal time intervals."""
        for _ in self.replay_runs(archive, num_runs):
            pass
        return self.result()

    def replay_runs(self, archive: DataFrame, num_runs: int = 2) -> Iterator[int]:
        """Replay the archive one run at a time, yielding the number of completed runs."""
        arrival_time = col(self.arrival_column)
        min_micros, max_micros = archive.agg(
            *(
                zeroifnull(unix_micros(agg_fn(arrival_time)))
                for agg_fn in (F.min, F.max)
            )
        ).first()
        interval = (max_micros - min_micros) // num_runs + 1
        with Workspace(self.spark) as workspace:
            input_dir = workspace.new_path("inbox")
            for run, start in enumerate(
                range(min_micros, max_micros + 1, interval), start=1
            ):
                start_time, end_time = (
                    timestamp_micros(lit(micros))
                    for micros in (start, start + interval - 1)
                )
                archive.filter(arrival_time.between(start_time, end_time)).write.mode(
                    "append"
                ).parquet(input_dir)
                self.catch_up(input_dir)
                yield run

    def _writer(self, input_dir: str, batch_bytes: int) -> DataStreamWriter:
        events = (
            self.spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(input_dir)
        )
        return self.sink(events).option("checkpointLocation", f"{self.root}/progress")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. It copies the session config at startup, so the caller's config can be restored afterwards."""
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.start()


class IncrementalStreamingJob(LiveJob):
    """A streaming job that updates tables incrementally, writing about as much data as each batch contains.

    Spark replays an interrupted batch on restart. To keep writes idempotent, every table commits its last batch id
    atomically with the rows and skips that batch if it is replayed.
    """

    @abstractmethod
    def updates(self, events: DataFrame) -> DataFrame:
        """Transform the event stream into a stream of new or changed rows."""

    @abstractmethod
    def apply(self, updates: DataFrame, batch_id: int, workspace: Workspace) -> None:
        """Apply one micro-batch of updates to the tables. `workspace` is scoped to the batch."""

    def sink(self, events: DataFrame) -> DataStreamWriter:
        return (
            self.updates(events)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Materialize and apply the batch, so the stateful step runs once and later steps can use adaptive execution."""
        with Workspace(self.spark) as workspace:
            self.apply(workspace.materialize(updates), batch_id, workspace)
