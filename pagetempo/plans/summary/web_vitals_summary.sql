WITH groups AS (
    SELECT * FROM $metric_rollup
), sessions AS (
    SELECT ga_session_id,
        CASE WHEN bool_or(event_name = 'first_visit') THEN 'New user' ELSE 'Returning user' END AS user_type,
        CASE WHEN bool_or(session_engaged > 0) THEN 'Engaged' ELSE 'Not engaged' END AS session_engagement
    FROM groups
    GROUP BY ga_session_id
)
SELECT sessions.*, country, device_category, device_os, traffic_medium, traffic_name, traffic_source, page_path,
    debug_target, event_timestamp, metric_id,
    metric_value / CASE event_name WHEN 'LCP' THEN 1000 ELSE 1 END AS metric_value,
    user_pseudo_id, session_revenue, event_name AS metric_name, strftime(event_timestamp, '%Y%m%d') AS event_date
FROM groups JOIN sessions USING (ga_session_id)
WHERE event_name NOT IN ('first_visit', 'purchase')
