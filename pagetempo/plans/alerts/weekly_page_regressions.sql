WITH weeks AS (
    SELECT page_path, metric_name, date_trunc('week', day)::DATE AS week_start, count(*) AS measurements,
        quantile_disc(metric_value, 0.75) AS p75, good_max
    FROM $rated_measurements
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT later.* EXCLUDE (good_max), earlier.measurements AS previous_measurements, earlier.p75 AS previous_p75,
    CASE WHEN earlier.p75 > 0 THEN later.p75 / earlier.p75 END AS p75_ratio
FROM weeks later JOIN weeks earlier USING (page_path, metric_name)
WHERE earlier.week_start = later.week_start - 7 AND later.p75 > later.good_max AND later.p75 > 1.25 * earlier.p75
