SELECT ga_session_id, count(DISTINCT user_pseudo_id) AS visitors,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'first_visit') AS new_visitors,
    count(DISTINCT user_pseudo_id) FILTER (session_engaged > 0) AS engaged_visitors, count(*) AS events,
    new_visitors NOT IN (0, visitors) OR engaged_visitors NOT IN (0, visitors) AS labels_conflict
FROM $flat_events
WHERE is_kept AND ga_session_id IS NOT NULL AND user_pseudo_id IS NOT NULL
GROUP BY ga_session_id
HAVING visitors > 1
