WITH counted AS (
    SELECT user_pseudo_id, ga_session_id, event_time::DATE AS day, count(*) OVER () AS all_events,
        count(DISTINCT batch_page_id) OVER (PARTITION BY user_pseudo_id, event_time::DATE) AS loads,
        count(DISTINCT event_time::DATE) OVER (PARTITION BY user_pseudo_id, ga_session_id) AS days
    FROM $flat_events
    WHERE user_pseudo_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_pseudo_id, count(*) AS events, count(*) / max(all_events) AS event_share,
    count(DISTINCT day) AS active_days, max(loads) AS busiest_day_loads,
    max(if(ga_session_id IS NULL, 0, days)) AS longest_session_days,
    busiest_day_loads >= 200 OR longest_session_days >= 7 AS automated
FROM counted
GROUP BY user_pseudo_id
