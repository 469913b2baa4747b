SELECT c.day, metric_name, device_category, count(*) AS measurements, count(DISTINCT m.day) AS days_with_data,
    quantile_disc(metric_value, 0.75) AS p75
FROM $measured_days c JOIN $measurements m ON m.day BETWEEN c.day - 27 AND c.day
GROUP BY ALL
