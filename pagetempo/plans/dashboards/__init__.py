"""Site-wide aggregates for dashboards: percentiles, distributions, trends and audiences."""
