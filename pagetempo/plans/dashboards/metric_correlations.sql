WITH reported AS (
    SELECT * FROM $page_load_values WHERE value IS NOT NULL
), pairs AS (
    SELECT a.device_category, a.metric_name AS metric_a, b.metric_name AS metric_b, a.value AS x, b.value AS y
    FROM reported a JOIN reported b USING (user_pseudo_id, batch_page_id)
    WHERE a.metric_name < b.metric_name
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY device_category, metric_a, metric_b ORDER BY x),
        by_y AS (PARTITION BY device_category, metric_a, metric_b ORDER BY y)
)
SELECT device_category, metric_a, metric_b, count(*) AS page_loads,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS rank_correlation
FROM ranked
GROUP BY 1, 2, 3
HAVING count(*) >= 10
