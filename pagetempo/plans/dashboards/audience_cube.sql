SELECT metric_name, grouping(user_type, session_engagement, device_category)::INTEGER AS level, user_type,
    session_engagement, device_category, count(*) AS measurements, count(DISTINCT ga_session_id) AS sessions,
    quantile_disc(metric_value, 0.75) AS p75
FROM $measurements
GROUP BY metric_name, CUBE (user_type, session_engagement, device_category)
