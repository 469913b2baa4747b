WITH source AS (
    SELECT * FROM daily_events WHERE event_date NOT IN (SELECT event_date FROM refresh_events)
    UNION ALL BY NAME
    SELECT * FROM refresh_events QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY event_date)
)
SELECT * FROM $web_vitals_summary
