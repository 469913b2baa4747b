"""Data quality checks on the event export that feeds the summary."""
