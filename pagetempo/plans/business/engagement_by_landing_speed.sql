WITH landings AS (
    SELECT * FROM $measurements
    WHERE metric_name = 'LCP'
    QUALIFY row_number() OVER (PARTITION BY ga_session_id ORDER BY event_timestamp, metric_value) = 1
), loads AS (
    SELECT ga_session_id, count(DISTINCT batch_page_id) AS page_loads FROM $flat_events GROUP BY ALL
)
SELECT user_type, least(greatest(floor(2 * metric_value), 0), 16)::INTEGER AS bucket, count(*) AS sessions,
    count(*) FILTER (session_engagement = 'Engaged') / count(*) AS engaged_share,
    count(*) FILTER (page_loads <= 1) / count(*) AS single_page_share
FROM landings JOIN loads USING (ga_session_id)
GROUP BY ALL
