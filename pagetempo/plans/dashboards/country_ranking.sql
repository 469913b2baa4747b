WITH compared AS (
    SELECT *, quantile_disc(metric_value, 0.75) OVER (PARTITION BY metric_name, device_os) AS overall FROM $measurements
)
SELECT metric_name, device_os, country, count(*) AS measurements, quantile_disc(metric_value, 0.75) AS p75,
    max(overall) AS overall_p75,
    (rank() OVER (PARTITION BY metric_name, device_os ORDER BY p75 DESC))::INTEGER AS slowness_rank
FROM compared
GROUP BY metric_name, device_os, country
HAVING count(*) >= 10
