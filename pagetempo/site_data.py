"""Access to a site's event export and configuration tables."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pagetempo.operators.measurements import (
    measurements_from_summary,
    labelled_measurements_from_events,
    measurements_from_events,
)
from pagetempo.schema import TABLE_SCHEMAS
from pagetempo.session import default_settings
from pagetempo.sources.export import read_with_schema
from pagetempo.sources.layouts import summary_table

SUMMARY_CONFIG_KEY = "pagetempo.summary"


def use_summary_table(
    spark: SparkSession, root: str | None
) -> AbstractContextManager[None]:
    """Return a context in which reports read measurements from the summary table at `root`, if given."""
    return default_settings(spark, {SUMMARY_CONFIG_KEY: root} if root else {})


@dataclass(frozen=True)
class SiteData:
    """Reader for a site's tables, stored in one folder as `<table>.parquet` files or directories."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def daily_events(self) -> DataFrame:
        return self._read("daily_events")

    def intraday_events(self) -> DataFrame:
        return self._read("intraday_events")

    def refresh_events(self) -> DataFrame:
        return self._read("refresh_events")

    def export_lines(self) -> DataFrame:
        return self._read("export_lines")

    def erasure_requests(self) -> DataFrame:
        return self._read("erasure_requests")

    def thresholds(self) -> DataFrame:
        return self._read("metric_thresholds")

    def releases(self) -> DataFrame:
        return self._read("site_releases")

    def page_groups(self) -> DataFrame:
        return self._read("page_groups")

    def measurements(self) -> DataFrame:
        """Return measurements from the summary table if `pagetempo.summary` is set, otherwise from daily events."""
        summary = self._summary()
        return (
            measurements_from_events(self.daily_events())
            if summary is None
            else measurements_from_summary(summary)
        )

    def labelled_measurements(self, *descriptive_columns: str) -> DataFrame:
        """Like `measurements`, but include the session labels and at least the given descriptive columns."""
        summary = self._summary()
        return (
            labelled_measurements_from_events(self.daily_events(), *descriptive_columns)
            if summary is None
            else measurements_from_summary(summary)
        )

    def _summary(self) -> DataFrame | None:
        root = self.spark.conf.get(SUMMARY_CONFIG_KEY, None)
        return summary_table(self.spark, root).read() if root else None

    def _read(self, table: str) -> DataFrame:
        return read_with_schema(self.spark, TABLE_SCHEMAS[table], self.path(table))
