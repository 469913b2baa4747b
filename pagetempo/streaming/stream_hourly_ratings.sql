WITH source AS (
    SELECT * FROM intraday_events
), experiences AS (
    SELECT event_name AS metric_name, metric_id, max(finite_value) AS value,
        date_trunc('hour', min(event_time)) AS hour_start
    FROM $flat_events
    WHERE is_vital AND metric_id IS NOT NULL AND event_time IS NOT NULL AND finite_value IS NOT NULL
    GROUP BY 1, 2
)
SELECT hour_start, metric_name, count(*) AS experiences, count(*) FILTER (value <= good_max) AS good,
    count(*) FILTER (value > good_max AND value <= poor_above) AS needs_improvement,
    count(*) FILTER (value > good_max AND value > poor_above) AS poor
FROM experiences JOIN metric_thresholds USING (metric_name)
GROUP BY ALL
