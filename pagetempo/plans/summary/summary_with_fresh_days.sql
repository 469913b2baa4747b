WITH source AS (
    SELECT * FROM daily_events
    UNION ALL BY NAME
    SELECT * FROM intraday_events WHERE event_date NOT IN (SELECT event_date FROM daily_events)
)
SELECT * FROM $web_vitals_summary
