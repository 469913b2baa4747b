WITH grouped AS (
    SELECT *,
        (SELECT arg_max(page_group, length(url_prefix)) FROM page_groups WHERE starts_with(page_path, url_prefix))
            AS matched
    FROM $rated_measurements
)
SELECT coalesce(matched, 'unassigned') AS page_group, metric_name, count(*) AS measurements,
    count(DISTINCT page_path) AS pages, quantile_disc(metric_value, 0.75) AS p75,
    count(*) FILTER (rating = 'good') / count(*) AS good_share, p75 <= max(good_max) AS passes
FROM grouped
GROUP BY 1, 2
