"""Performance regression alerts and root cause analysis."""
