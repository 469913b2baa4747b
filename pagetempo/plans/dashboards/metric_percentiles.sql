SELECT metric_name, count(*) AS measurements, count(DISTINCT ga_session_id) AS sessions,
    quantile_disc(metric_value, 0.5) AS p50, quantile_disc(metric_value, 0.75) AS p75,
    quantile_disc(metric_value, 0.9) AS p90, quantile_disc(metric_value, 0.95) AS p95,
    quantile_disc(metric_value, 0.99) AS p99
FROM $measurements
GROUP BY ALL
