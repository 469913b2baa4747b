WITH releases AS (
    SELECT *, make_timestamp(epoch_us(released_at)) AS since,
        translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site
    FROM site_releases
), hosted AS (
    SELECT *,
        translate(
            regexp_extract(page_path, '://([^/#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS site
    FROM $measurements
    WHERE contains(page_path, '://')
), live AS (
    SELECT * FROM hosted JOIN releases USING (site)
    WHERE since <= event_timestamp
    QUALIFY row_number() OVER (PARTITION BY ga_session_id, metric_id ORDER BY since DESC, release_id DESC) = 1
)
SELECT release_id, metric_name, host, version, count(*) AS measurements, quantile_disc(metric_value, 0.75) AS p75,
    lag(release_id) OVER in_order AS previous_release_id, p75 - lag(p75) OVER in_order AS p75_change
FROM live
GROUP BY release_id, metric_name, host, version, site, since
WINDOW in_order AS (PARTITION BY site, metric_name ORDER BY since, release_id)
