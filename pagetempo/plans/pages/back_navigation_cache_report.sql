WITH returns AS (
    SELECT *, navigation_type = 'back-forward-cache' AS hit
    FROM $page_loads
    WHERE navigation_type IN ('back-forward-cache', 'back-forward') AND page_path IS NOT NULL
)
SELECT page_path, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS misses, hits / count(*) AS hit_rate,
    quantile_disc(lcp, 0.75) FILTER (hit) AS hit_lcp_p75, quantile_disc(lcp, 0.75) FILTER (NOT hit) AS miss_lcp_p75
FROM returns
GROUP BY page_path
