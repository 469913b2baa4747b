WITH delivered AS (
    SELECT * FROM daily_events WHERE event_date NOT IN (SELECT event_date FROM refresh_events)
    UNION ALL BY NAME
    SELECT * FROM refresh_events QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY event_date)
), remaining AS (
    SELECT * FROM delivered ANTI JOIN erasure_requests USING (user_pseudo_id)
), shown AS (
    SELECT 1 AS run_number, * FROM $web_vitals_summary
    UNION ALL
    SELECT 2, * FROM (WITH source AS (FROM delivered) FROM $web_vitals_summary)
    UNION ALL
    SELECT unnest([3, 4]), * FROM (WITH source AS (FROM remaining) FROM $web_vitals_summary)
)
SELECT run_number, event_date, metric_name,
    count(*) AS row_count,
    count(DISTINCT ga_session_id) AS sessions,
    count(DISTINCT user_pseudo_id) AS visitors,
    count(*) FILTER (user_type = 'New user') AS new_user_rows,
    count(*) FILTER (session_engagement = 'Engaged') AS engaged_rows,
    quantile_disc(metric_value, 0.75) FILTER (isfinite(metric_value)) AS p75
FROM shown
GROUP BY ALL
