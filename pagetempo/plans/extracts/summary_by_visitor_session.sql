WITH kept AS (
    SELECT * FROM $flat_events WHERE is_kept
), sessions AS (
    SELECT user_pseudo_id, ga_session_id,
        CASE WHEN bool_or(event_name = 'first_visit') THEN 'New user' ELSE 'Returning user' END AS user_type,
        CASE WHEN bool_or(session_engaged > 0) THEN 'Engaged' ELSE 'Not engaged' END AS session_engagement,
        sum(purchase_revenue) FILTER (event_name = 'purchase') AS session_revenue
    FROM kept
    GROUP BY user_pseudo_id, ga_session_id
), metrics AS (
    SELECT user_pseudo_id, ga_session_id, event_name AS metric_name, metric_id,
        max(if(event_name = 'LCP', metric_value / 1000, metric_value)) AS metric_value,
        max(event_time) AS event_timestamp, min(page_path) AS page_path
    FROM kept
    WHERE is_vital AND metric_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM metrics JOIN sessions USING (user_pseudo_id, ga_session_id)
