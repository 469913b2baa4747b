"""Build and maintain the summary table."""
