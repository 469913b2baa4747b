WITH source AS (
    SELECT * FROM intraday_events
), windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        metric_name, finite_value > good_max AND finite_value > poor_above AS is_poor
    FROM $flat_events JOIN metric_thresholds ON metric_name = event_name
    WHERE is_vital AND event_time IS NOT NULL AND finite_value IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, metric_name, count(*) AS reports,
    count(*) FILTER (is_poor) AS poor_reports, poor_reports / reports AS poor_share
FROM windowed
GROUP BY window_start, metric_name
HAVING reports >= 5 AND poor_reports * 5 >= reports
