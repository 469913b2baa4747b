"""Row-level tables derived from the events, for ad-hoc analysis and downstream tools."""
