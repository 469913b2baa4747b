WITH pages AS (
    SELECT metric_name, page_path, count(*) AS measurements, quantile_disc(metric_value, 0.75) AS p75,
        count(*) / sum(count(*)) OVER (PARTITION BY metric_name) AS traffic_share
    FROM $measurements
    WHERE page_path IS NOT NULL
    GROUP BY 1, 2
)
SELECT metric_name,
    (row_number() OVER (PARTITION BY metric_name ORDER BY p75 DESC, measurements DESC, page_path))::INTEGER
        AS page_rank,
    page_path, measurements, p75, traffic_share
FROM pages
WHERE measurements >= 10
QUALIFY page_rank <= 20
