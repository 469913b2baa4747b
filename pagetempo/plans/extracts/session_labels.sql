WITH named AS (
    SELECT *, min(event_name) OVER (PARTITION BY ga_session_id, metric_id) AS group_name
    FROM $flat_events
    WHERE is_kept AND ga_session_id IS NOT NULL
)
SELECT ga_session_id,
    CASE WHEN bool_or(group_name = 'first_visit') THEN 'New user' ELSE 'Returning user' END AS user_type,
    CASE WHEN bool_or(session_engaged > 0) THEN 'Engaged' ELSE 'Not engaged' END AS session_engagement,
    count(DISTINCT [metric_id]) FILTER (group_name NOT IN ('first_visit', 'purchase')) AS summary_rows,
    min(event_time) AS first_time, max(event_time) AS last_time, count(DISTINCT event_date) AS shards
FROM named
GROUP BY ga_session_id
