WITH loads AS (
    SELECT *,
        rank() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY started_at DESC, batch_page_id DESC) = 1
            AS is_exit
    FROM $page_load_values
    WHERE ga_session_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT page_path, metric_name,
    CASE WHEN value <= good_max THEN 'good' WHEN value > poor_above THEN 'poor' ELSE 'needs_improvement' END AS rating,
    count(*) AS page_loads, count(*) FILTER (is_exit) AS exits, exits / page_loads AS exit_rate
FROM loads JOIN metric_thresholds USING (metric_name)
WHERE metric_name IN ('LCP', 'CLS', 'INP') AND value IS NOT NULL AND page_path IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 5
