SELECT event_date AS shard_date, event_time, event_name, user_pseudo_id, ga_session_id, metric_id, debug_target,
    metric_value, session_engaged, page_path, country, device_category, device_os, traffic_medium, traffic_name,
    traffic_source, purchase_revenue
FROM $flat_events
