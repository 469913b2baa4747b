WITH sessions AS (
    SELECT ga_session_id, metric_name, quantile_disc(metric_value, 0.75) AS p75,
        CASE WHEN p75 <= good_max THEN 'good' WHEN p75 > poor_above THEN 'poor' ELSE 'needs_improvement' END AS grade
    FROM $rated_measurements
    GROUP BY ga_session_id, metric_name, good_max, poor_above
), purchases AS (
    SELECT * FROM $flat_events WHERE event_name = 'purchase'
), placed AS (
    SELECT ga_session_id, coalesce(max(purchase_revenue), 0) AS worth
    FROM purchases WHERE transaction_id IS NOT NULL GROUP BY ga_session_id, transaction_id
    UNION ALL
    SELECT ga_session_id, coalesce(max(purchase_revenue), 0)
    FROM purchases WHERE transaction_id IS NULL GROUP BY ga_session_id, event_timestamp
)
SELECT metric_name, grade AS rating, count(DISTINCT ga_session_id) AS sessions,
    count(DISTINCT ga_session_id) FILTER (worth IS NOT NULL) AS buying_sessions,
    buying_sessions / count(DISTINCT ga_session_id) AS conversion_rate, count(worth) AS orders,
    coalesce(sum(worth), 0) AS revenue, revenue / count(DISTINCT ga_session_id) AS revenue_per_session
FROM sessions LEFT JOIN placed USING (ga_session_id)
GROUP BY 1, 2
