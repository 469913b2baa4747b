WITH compared AS (
    SELECT *, event_timestamp - INTERVAL 6 HOUR AS site_time,
        quantile_disc(metric_value, 0.75) OVER (PARTITION BY metric_name) AS overall
    FROM $measurements
)
SELECT metric_name, isodow(site_time)::INTEGER AS weekday, hour(site_time)::INTEGER AS hour_of_day,
    count(*) AS measurements, quantile_disc(metric_value, 0.75) AS p75, p75 / nullif(max(overall), 0) AS p75_ratio
FROM compared
GROUP BY 1, 2, 3
