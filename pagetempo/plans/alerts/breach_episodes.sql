WITH breaches AS (
    SELECT metric_name, device_category, day, count(*) AS n, quantile_disc(metric_value, 0.75) AS p75,
        lag(day) OVER (PARTITION BY metric_name, device_category ORDER BY day) IS DISTINCT FROM day - 1 AS is_start
    FROM $rated_measurements
    GROUP BY metric_name, device_category, day, good_max
    HAVING p75 > good_max
), dated AS (
    SELECT *, max(day) FILTER (is_start) OVER (PARTITION BY metric_name, device_category ORDER BY day) AS start_day
    FROM breaches
)
SELECT metric_name, device_category, start_day, max(day) AS end_day, count(*)::INTEGER AS days,
    sum(n)::BIGINT AS measurements, max(p75) AS worst_p75, first(day ORDER BY p75 DESC, day) AS worst_day,
    max(day) = (SELECT max(day) FROM $measurements) AS ongoing
FROM dated
GROUP BY 1, 2, 3
