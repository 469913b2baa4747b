WITH looked_up AS (
    SELECT *, list_filter(event_params, lambda p: p.key = 'metric_value')[1].value AS reported FROM $parsed_lines
)
SELECT line_id, status, event_name, event_timestamp, user_pseudo_id, geo.country AS country,
    CASE WHEN status = 'accepted' THEN coalesce(len(event_params), 0)::INTEGER END AS param_count,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
    coalesce(reported.double_value, reported.int_value) AS metric_value
FROM looked_up
