-- Summary rows with a finite value and a time.
SELECT *, event_timestamp::DATE AS day
FROM $web_vitals_summary
WHERE isfinite(metric_value) AND event_timestamp IS NOT NULL
