WITH fates AS (
    SELECT event_date, purchase_revenue,
        CASE
            WHEN NOT is_kept THEN 'other_name'
            WHEN ga_session_id IS NULL THEN 'no_session'
            WHEN min(event_name) OVER (PARTITION BY is_kept, ga_session_id, metric_id) IN ('first_visit', 'purchase')
                THEN 'label_only'
            ELSE 'summarised'
        END AS fate
    FROM $flat_events
)
SELECT event_date, fate, count(*) AS events, sum(purchase_revenue) AS revenue FROM fates GROUP BY ALL
