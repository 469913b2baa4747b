-- One row per visitor and batch_page_id.
SELECT user_pseudo_id, batch_page_id, min(event_time) AS started_at, min(ga_session_id) AS ga_session_id,
    min(page_path) AS page_path, min(device_category) AS device_category, min(browser) AS browser,
    min(navigation_type) AS navigation_type, min(connection_type) AS connection_type,
    bool_or(is_vital) AS has_vital, bool_or(event_name = 'page_view') AS has_view,
    max(finite_value) FILTER (event_name = 'LCP') AS lcp,
    max(finite_value) FILTER (event_name = 'FID') AS fid,
    max(finite_value) FILTER (event_name = 'CLS') AS cls,
    max(finite_value) FILTER (event_name = 'INP') AS inp,
    max(finite_value) FILTER (event_name = 'TTFB') AS ttfb,
    max(finite_value) FILTER (event_name = 'FCP') AS fcp,
    max(metric_value) FILTER (event_name = 'LCP' AND isfinite(metric_value)) AS lcp_millis
FROM $flat_events
WHERE user_pseudo_id IS NOT NULL AND batch_page_id IS NOT NULL
GROUP BY user_pseudo_id, batch_page_id
