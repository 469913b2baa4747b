WITH source AS (SELECT * FROM intraday_events)
SELECT * FROM $web_vitals_summary
