SELECT * FROM $web_vitals_summary
QUALIFY metric_name = 'LCP' AND event_timestamp::DATE > max(event_timestamp::DATE) OVER () - 28
