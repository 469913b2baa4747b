WITH source AS (SELECT * FROM daily_events UNION ALL BY NAME SELECT * FROM intraday_events)
SELECT * FROM $web_vitals_summary
