WITH metrics AS (
    SELECT page_path, device_category, metric_name, good_max, count(*) AS n,
        CASE WHEN count(*) >= 5 THEN quantile_disc(metric_value, 0.75) END AS p75
    FROM $rated_measurements
    WHERE metric_name IN ('LCP', 'CLS', 'INP') AND page_path IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT page_path, device_category, sum(n)::BIGINT AS measurements, max(p75) FILTER (metric_name = 'LCP') AS lcp_p75,
    max(p75) FILTER (metric_name = 'CLS') AS cls_p75, max(p75) FILTER (metric_name = 'INP') AS inp_p75,
    CASE WHEN lcp_p75 IS NULL OR cls_p75 IS NULL THEN 'insufficient' WHEN bool_or(p75 > good_max) THEN 'fail'
        ELSE 'pass' END AS verdict
FROM metrics
GROUP BY 1, 2
