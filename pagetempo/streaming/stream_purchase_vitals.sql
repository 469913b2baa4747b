WITH source AS (
    SELECT * FROM intraday_events
), purchases AS (
    SELECT user_pseudo_id, event_time AS purchased_at, max(purchase_revenue) AS revenue
    FROM $flat_events
    WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), seen AS (
    SELECT DISTINCT user_pseudo_id AS visitor, event_name, event_time, metric_value, finite_value
    FROM $flat_events
    WHERE is_vital AND finite_value IS NOT NULL
)
SELECT purchases.*, count(visitor) AS reports, max(finite_value) FILTER (event_name = 'LCP') AS worst_lcp,
    max(finite_value) FILTER (event_name = 'CLS') AS worst_cls,
    max(finite_value) FILTER (event_name = 'INP') AS worst_inp
FROM purchases
LEFT JOIN seen ON visitor = user_pseudo_id AND event_time BETWEEN purchased_at - INTERVAL 30 MINUTE AND purchased_at
GROUP BY ALL
