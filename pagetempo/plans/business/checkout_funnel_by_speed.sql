WITH steps AS (
    SELECT ga_session_id AS id, event_name, event_timestamp AS t FROM $flat_events
), landings AS (
    SELECT ga_session_id AS id, rating FROM $rated_measurements
    WHERE metric_name = 'LCP'
    QUALIFY row_number() OVER (PARTITION BY ga_session_id ORDER BY event_timestamp, metric_value) = 1
), funnels AS (
    SELECT rating, [count(*), count(t1), count(t2), count(t3), count(t4)] AS counts
    FROM landings l,
        LATERAL (SELECT min(t) AS t1 FROM steps s WHERE s.id = l.id AND event_name = 'view_item'),
        LATERAL (SELECT min(t) AS t2 FROM steps s WHERE s.id = l.id AND event_name = 'add_to_cart' AND t > t1),
        LATERAL (SELECT min(t) AS t3 FROM steps s WHERE s.id = l.id AND event_name = 'begin_checkout' AND t > t2),
        LATERAL (SELECT min(t) AS t4 FROM steps s WHERE s.id = l.id AND event_name = 'purchase' AND t > t3)
    GROUP BY rating
)
SELECT rating, step::INTEGER AS step,
    ['session', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase'][step + 1] AS step_name,
    counts[step + 1] AS sessions, counts[step + 1] / nullif(counts[step], 0) AS step_rate
FROM (SELECT *, unnest(range(5)) AS step FROM funnels)
