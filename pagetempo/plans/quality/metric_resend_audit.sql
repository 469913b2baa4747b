WITH sent AS (
    SELECT *, count(DISTINCT ga_session_id) OVER (PARTITION BY event_name, metric_id) AS sessions
    FROM $flat_events
    WHERE is_vital AND metric_id IS NOT NULL AND event_time IS NOT NULL
        AND isfinite(metric_value) AND isfinite(metric_delta)
), series AS (
    SELECT event_name, metric_id, sessions, count(*) AS reports, max(metric_value) AS largest,
        last(metric_value ORDER BY event_time, metric_value) AS latest, sum(metric_delta) AS deltas
    FROM (SELECT DISTINCT event_name, metric_id, sessions, event_time, metric_value, metric_delta FROM sent)
    GROUP BY ALL
)
SELECT event_name AS metric_name, count(*) AS series, count(*) FILTER (reports > 1) AS resent,
    count(*) FILTER (latest < largest) AS last_below_largest,
    count(*) FILTER (abs(deltas - latest) > 0.00005) AS deltas_off, count(*) FILTER (sessions > 1) AS split_sessions
FROM series
GROUP BY ALL
