WITH source AS (SELECT DISTINCT * EXCLUDE (received_at) FROM intraday_events)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, batch_page_id, metric_id, metric_value
FROM $flat_events
