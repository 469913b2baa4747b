"""Scratch space in the cluster's shared checkpoint directory, where results survive executor loss."""

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from pagetempo.sources.folders import TemporaryFolder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Falls back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


class Workspace:
    """A temporary folder on shared storage. As a context manager, it is deleted recursively on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        self._folder.remove()

    def new_path(self, prefix: str) -> str:
        return f"{self._folder.path}/{prefix}-{uuid.uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        path = self.new_path("step")
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


_session_workspaces: dict[SparkSession, Workspace] = {}
_session_workspaces_lock = threading.Lock()


def get_session_workspace(spark: SparkSession) -> Workspace:
    """Get or create the session's workspace, which is retained until `release_scratch` or application exit."""
    with _session_workspaces_lock:
        if spark not in _session_workspaces:
            _session_workspaces[spark] = Workspace(spark)
        return _session_workspaces[spark]


def release_scratch(spark: SparkSession) -> None:
    """Delete the session's scratch data. Call this in long-lived sessions once results have been consumed."""
    with _session_workspaces_lock:
        if workspace := _session_workspaces.pop(spark, None):
            workspace.remove()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, retained until `release_scratch` or application exit."""
    return get_session_workspace(spark).new_path(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage and read it back. It is retained until `release_scratch` or application exit.

    Use this when several branches read an expensive result that Spark would otherwise recompute for each. Each branch
    then benefits from column pruning, and the planner has accurate size statistics for broadcast decisions.
    """
    return get_session_workspace(df.sparkSession).materialize(df)


class LoopCheckpointer:
    """Truncates lineage in a loop. Each checkpoint replaces the previous one, so at most two exist at a time."""

    def __init__(self):
        self._workspace = None

    def store(self, df: DataFrame) -> DataFrame:
        previous_workspace, self._workspace = self._workspace, Workspace(
            df.sparkSession
        )
        checkpointed = self._workspace.materialize(df)
        if previous_workspace:
            previous_workspace.remove()
        return checkpointed
