WITH shares AS (
    SELECT page_path, metric_name, count(*) AS n, avg((rating = 'good')::INTEGER) AS p, 1.96::DOUBLE AS z
    FROM $rated_measurements
    WHERE page_path IS NOT NULL
    GROUP BY 1, 2
)
SELECT page_path, metric_name, n AS measurements, p AS good_share,
    (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS share_low,
    (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS share_high,
    CASE WHEN share_low >= 0.75 THEN 'pass' WHEN share_high < 0.75 THEN 'fail' ELSE 'undecided' END AS verdict
FROM shares
