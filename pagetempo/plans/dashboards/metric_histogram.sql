WITH placed AS (
    SELECT metric_name, good_max, least(greatest(floor(metric_value / good_max * 10), 0), 40) AS own
    FROM $rated_measurements
    WHERE good_max > 0
)
SELECT metric_name, bucket::INTEGER AS bucket, bucket * good_max / 10 AS lower_edge,
    count(*) FILTER (own = bucket) AS measurements, count(*) FILTER (own <= bucket) / count(*) AS cumulative_share
FROM (SELECT *, unnest(range(41)) AS bucket FROM placed)
GROUP BY ALL
