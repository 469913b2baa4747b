WITH daily AS (
    SELECT page_path, metric_name, day, quantile_disc(metric_value, 0.75) AS p75 FROM $measurements GROUP BY ALL
), runs AS (
    SELECT page_path, metric_name, cut.day AS change_day, point.day >= cut.day AS is_after, point.p75,
        quantile_disc(point.p75, 0.5) OVER (PARTITION BY page_path, metric_name, cut.day, point.day >= cut.day) AS level
    FROM daily cut JOIN daily point USING (page_path, metric_name)
), splits AS (
    SELECT page_path, metric_name, count(*)::INTEGER AS days, change_day,
        max(level) FILTER (NOT is_after) AS level_before, max(level) FILTER (is_after) AS level_after,
        sum(abs(p75 - level)) AS cost, min(cost) OVER (PARTITION BY page_path, metric_name) AS least_cost
    FROM runs
    GROUP BY page_path, metric_name, change_day
    HAVING count(*) >= 14 AND count(*) FILTER (is_after) >= 5 AND count(*) FILTER (NOT is_after) >= 5
)
SELECT * EXCLUDE (cost, least_cost)
FROM splits
WHERE cost <= least_cost + least_cost * 1e-9
QUALIFY change_day = min(change_day) OVER (PARTITION BY page_path, metric_name)
