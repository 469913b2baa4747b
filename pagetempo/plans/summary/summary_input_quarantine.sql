WITH entries AS (
    SELECT event_date, event_timestamp, event_name, user_pseudo_id, param_key,
        list_filter(event_params, lambda p: p.key = param_key) AS found
    FROM (
        SELECT *,
            unnest(['ga_session_id', 'metric_id', 'page_location', 'debug_target', 'session_engaged', 'metric_value'])
                AS param_key
        FROM daily_events
    )
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB', 'first_visit', 'purchase')
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, 'repeated_key' AS problem, param_key
FROM entries
WHERE len(found) > 1
UNION ALL
SELECT event_date, event_timestamp, event_name, user_pseudo_id, 'malformed_number', param_key
FROM entries
WHERE param_key = 'session_engaged' AND found[1].value.double_value IS NULL AND found[1].value.int_value IS NULL
    AND found[1].value.string_value IS NOT NULL AND try_cast(found[1].value.string_value AS DECIMAL(38, 9)) IS NULL
