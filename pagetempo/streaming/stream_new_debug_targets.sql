WITH known AS (
    SELECT event_name, debug_target FROM $flat_events
), live AS (
    WITH source AS (SELECT * FROM intraday_events)
    SELECT * FROM $flat_events WHERE is_vital AND debug_target <> ''
)
SELECT event_name AS metric_name, debug_target, count(*) AS reports, min(event_time) AS first_seen,
    max(event_time) AS last_seen, min(page_path) AS example_page, max(finite_value) AS worst_value
FROM live ANTI JOIN known USING (event_name, debug_target)
GROUP BY ALL
