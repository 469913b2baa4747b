WITH daily AS (
    SELECT day, metric_name, count(*) AS measurements, quantile_disc(metric_value, 0.75) AS p75
    FROM $measurements
    GROUP BY ALL
), calendar AS (
    SELECT unnest((SELECT list(day) FROM $measured_days)) AS day, metric_name
    FROM (SELECT DISTINCT metric_name FROM daily)
)
SELECT c.day, c.metric_name, coalesce(today.measurements, 0) AS measurements, today.p75,
    earlier.p75 AS p75_week_before, today.p75 - earlier.p75 AS p75_change
FROM calendar c
LEFT JOIN daily today ON today.metric_name = c.metric_name AND today.day = c.day
LEFT JOIN daily earlier ON earlier.metric_name = c.metric_name AND earlier.day = c.day - 7
