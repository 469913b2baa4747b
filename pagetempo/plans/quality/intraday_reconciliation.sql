WITH daily AS (
    SELECT event_date, event_name, event_timestamp, user_pseudo_id, batch_page_id
    FROM daily_events SEMI JOIN intraday_events USING (event_date)
), intraday AS (
    SELECT event_date, event_name, event_timestamp, user_pseudo_id, batch_page_id
    FROM intraday_events SEMI JOIN daily_events USING (event_date)
), sides AS (
    SELECT *, 'daily' AS side FROM daily
    UNION ALL SELECT *, 'intraday' FROM intraday
    UNION ALL SELECT *, 'both' FROM (SELECT * FROM daily INTERSECT ALL SELECT * FROM intraday)
)
SELECT event_date, event_name, count(*) FILTER (side = 'daily') AS daily_rows,
    count(*) FILTER (side = 'intraday') AS intraday_rows, count(*) FILTER (side = 'both') AS matched,
    daily_rows - matched AS only_daily, intraday_rows - matched AS only_intraday
FROM sides
GROUP BY event_date, event_name
