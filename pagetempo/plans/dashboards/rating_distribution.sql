SELECT date_trunc('week', day)::DATE AS week_start, metric_name, device_category, count(*) AS measurements,
    count(*) FILTER (rating = 'good') AS good, count(*) FILTER (rating = 'needs_improvement') AS needs_improvement,
    count(*) FILTER (rating = 'poor') AS poor, good / measurements AS good_share, poor / measurements AS poor_share
FROM $rated_measurements
GROUP BY 1, 2, 3
