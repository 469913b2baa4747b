WITH arrivals AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
        (epoch_us(received_at) - event_timestamp) / 1e6 AS delay,
        (max(event_timestamp) OVER earlier - event_timestamp) / 1e6 AS behind
    FROM intraday_events
    WHERE event_timestamp IS NOT NULL
    WINDOW earlier AS (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT received_day, count(*) AS events, quantile_disc(delay, 0.5) AS delay_p50,
    quantile_disc(delay, 0.99) AS delay_p99, count(*) FILTER (behind > 600) AS behind_10_minutes,
    count(*) FILTER (behind > 3600) AS behind_1_hour, count(*) FILTER (behind > 86400) AS behind_24_hours
FROM arrivals
GROUP BY ALL
