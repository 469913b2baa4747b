SELECT metric_name, count(*) AS measurements, count(*) FILTER (automated) / count(*) AS automated_share,
    quantile_disc(metric_value, 0.75) AS p75,
    quantile_disc(metric_value, 0.75) FILTER (automated IS NOT TRUE) AS people_p75
FROM $measurements LEFT JOIN $automated_visitor_flags USING (user_pseudo_id)
GROUP BY metric_name
