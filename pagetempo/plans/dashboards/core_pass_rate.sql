WITH loads AS (
    SELECT device_category, connection_type, string_agg(metric_name) FILTER (value > good_max) AS missed
    FROM $page_load_values JOIN metric_thresholds USING (metric_name)
    WHERE metric_name IN ('LCP', 'CLS', 'INP') AND value IS NOT NULL
    GROUP BY user_pseudo_id, batch_page_id, device_category, connection_type
)
SELECT device_category, connection_type, count(*) AS page_loads, 1 - count(missed) / count(*) AS pass_rate,
    count(*) FILTER (missed = 'LCP') AS only_lcp, count(*) FILTER (missed = 'CLS') AS only_cls,
    count(*) FILTER (missed = 'INP') AS only_inp
FROM loads
GROUP BY 1, 2
