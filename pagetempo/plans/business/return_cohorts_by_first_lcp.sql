WITH activity AS (
    SELECT user_pseudo_id, event_name, date_trunc('week', event_time)::DATE AS week FROM $flat_events
), cohorts AS (
    SELECT user_pseudo_id, min(week) AS cohort_week FROM activity WHERE event_name = 'first_visit' GROUP BY ALL
), ratings AS (
    SELECT user_pseudo_id, first(rating ORDER BY event_timestamp, metric_value) AS first_rating
    FROM $rated_measurements
    WHERE metric_name = 'LCP'
    GROUP BY ALL
), followed AS (
    SELECT *, unnest(range(((SELECT max(week) FROM activity) - cohort_week) // 7 + 1))::INTEGER AS weeks_later
    FROM cohorts LEFT JOIN ratings USING (user_pseudo_id)
)
SELECT cohort_week, coalesce(first_rating, 'unmeasured') AS rating, weeks_later,
    count(DISTINCT user_pseudo_id) AS cohort_size,
    count(DISTINCT user_pseudo_id) FILTER (week = cohort_week + 7 * weeks_later) AS active_visitors,
    active_visitors / cohort_size AS return_rate
FROM followed JOIN (SELECT DISTINCT user_pseudo_id, week FROM activity) USING (user_pseudo_id)
GROUP BY 1, 2, 3
