WITH awaited AS (
    SELECT * FROM intraday_events WHERE event_date NOT IN (SELECT event_date FROM daily_events)
), streamed AS (
    WITH source AS (FROM awaited)
    SELECT DISTINCT ga_session_id AS session, metric_id AS id FROM $flat_events
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB', 'first_visit', 'purchase')
), shown AS (
    WITH source AS (FROM daily_events UNION ALL BY NAME FROM awaited)
    SELECT * FROM $web_vitals_summary
)
SELECT shown.*, session IS NOT NULL AS live
FROM shown LEFT JOIN streamed ON ga_session_id = session AND metric_id IS NOT DISTINCT FROM id
