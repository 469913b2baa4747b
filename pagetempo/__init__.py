"""Page-performance analytics on Spark: from nested event exports to summary tables, reports and alerts."""

__version__ = "0.1.0"
