SELECT event_date, metric_name, count(*) AS row_count, count(DISTINCT ga_session_id) AS sessions,
    count(*) FILTER (user_type = 'New user') AS new_user_rows,
    count(*) FILTER (session_engagement = 'Engaged') AS engaged_rows, max(metric_value) AS max_value
FROM $web_vitals_summary
GROUP BY ALL
