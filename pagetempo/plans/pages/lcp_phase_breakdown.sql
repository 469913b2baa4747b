SELECT page_path, count(*) AS page_loads, quantile_disc(ttfb, 0.75) AS server_p75,
    quantile_disc(fcp - ttfb, 0.75) AS paint_p75, quantile_disc(lcp_millis - fcp, 0.75) AS content_p75,
    CASE WHEN server_p75 >= greatest(paint_p75, content_p75) THEN 'server' WHEN paint_p75 >= content_p75 THEN 'paint'
        ELSE 'content' END AS slowest_phase
FROM $page_loads
WHERE 0 <= ttfb AND ttfb <= fcp AND fcp <= lcp_millis AND page_path IS NOT NULL
GROUP BY page_path
HAVING count(*) >= 5
