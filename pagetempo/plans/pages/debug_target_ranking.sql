WITH targets AS (
    SELECT metric_name, page_path, debug_target, count(*) AS measurements,
        count(*) FILTER (rating <> 'good') AS bad_measurements, quantile_disc(metric_value, 0.75) AS p75
    FROM $rated_measurements
    WHERE page_path IS NOT NULL AND debug_target <> ''
    GROUP BY ALL
)
SELECT metric_name, page_path,
    (row_number() OVER (page ORDER BY bad_measurements DESC, debug_target))::INTEGER AS target_rank, debug_target,
    measurements, bad_measurements, p75, bad_measurements / sum(bad_measurements) OVER page AS bad_share
FROM targets
WHERE bad_measurements > 0
WINDOW page AS (PARTITION BY metric_name, page_path)
QUALIFY target_rank <= 3
