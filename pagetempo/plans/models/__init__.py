"""Statistical models of page speed."""
