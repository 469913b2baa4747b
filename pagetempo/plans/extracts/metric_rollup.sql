SELECT ga_session_id, metric_id, count(*) AS events, min(event_name) AS event_name, min(country) AS country,
    min(device_category) AS device_category, min(device_os) AS device_os, min(traffic_medium) AS traffic_medium,
    min(traffic_name) AS traffic_name, min(traffic_source) AS traffic_source, min(page_path) AS page_path,
    min(debug_target) AS debug_target, min(user_pseudo_id) AS user_pseudo_id, max(event_time) AS event_timestamp,
    max(metric_value) AS metric_value, max(session_engaged) AS session_engaged,
    sum(purchase_revenue) AS session_revenue
FROM $flat_events
WHERE is_kept
GROUP BY ga_session_id, metric_id
