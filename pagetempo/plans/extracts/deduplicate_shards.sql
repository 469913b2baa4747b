WITH copies AS (
    SELECT *, count(*) AS copies FROM daily_events GROUP BY ALL
)
SELECT event_date, event_name, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    sum(copies * ecommerce.purchase_revenue) AS revenue_before, sum(ecommerce.purchase_revenue) AS revenue_after
FROM copies
GROUP BY ALL
