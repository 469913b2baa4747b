SELECT date_trunc('week', started_at)::DATE AS week_start, browser, metric_name, count(*) AS page_loads,
    count(value) AS reported, count(value) / count(*) AS coverage
FROM $page_load_values
WHERE has_view AND started_at IS NOT NULL
GROUP BY ALL
