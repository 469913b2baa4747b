WITH marked AS (
    SELECT *, delivered_at = max(delivered_at) OVER (PARTITION BY event_date) AS is_newest FROM refresh_events
)
SELECT event_date, make_timestamp(epoch_us(max(delivered_at))) AS delivered_at,
    count(DISTINCT delivered_at) AS deliveries, count(*) FILTER (is_newest) AS events,
    count(*) FILTER (is_newest AND event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB', 'first_visit', 'purchase'))
        AS kept_events,
    sum(ecommerce.purchase_revenue) FILTER (is_newest) AS revenue, count(*) FILTER (NOT is_newest) AS superseded_events
FROM marked
GROUP BY event_date
