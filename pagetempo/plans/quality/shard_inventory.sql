WITH shards AS (
    SELECT try_strptime(event_date, '%Y%m%d')::DATE AS shard_date, count(*) AS events,
        count(*) FILTER (is_kept) AS kept_events, count(DISTINCT user_pseudo_id) AS visitors,
        count(*) FILTER ((event_time - INTERVAL 6 HOUR) < try_strptime(event_date, '%Y%m%d')) AS late_events
    FROM $flat_events
    WHERE regexp_full_match(event_date, '[0-9]{8}')
    GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(shard_date), max(shard_date), INTERVAL 1 DAY))::DATE AS day FROM shards
)
SELECT day AS shard_date, coalesce(events, 0) AS events, coalesce(kept_events, 0) AS kept_events,
    coalesce(visitors, 0) AS visitors, coalesce(late_events, 0) AS late_events,
    CASE
        WHEN shards.events IS NULL THEN 'missing'
        WHEN shards.events < (SELECT avg(s.events) / 2 FROM shards s WHERE day - s.shard_date BETWEEN 1 AND 7)
            THEN 'thin'
        ELSE 'ok'
    END AS status
FROM calendar LEFT JOIN shards ON day = shards.shard_date
