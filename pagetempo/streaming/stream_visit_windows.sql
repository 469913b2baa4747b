WITH source AS (
    SELECT * FROM intraday_events
), marked AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS gap
    FROM $flat_events
    WHERE user_pseudo_id IS NOT NULL AND event_time IS NOT NULL
), dated AS (
    SELECT *,
        max(event_time) FILTER (gap IS NULL OR gap > 1800000000)
            OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit_start
    FROM marked
)
SELECT user_pseudo_id, visit_start, max(event_time) AS visit_end, count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    max(finite_value) FILTER (event_name = 'LCP') AS worst_lcp,
    max(finite_value) FILTER (event_name = 'CLS') AS worst_cls,
    max(finite_value) FILTER (event_name = 'INP') AS worst_inp
FROM dated
GROUP BY ALL
