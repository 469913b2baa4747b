SELECT metric_name, (3 - bit_count(grouping(traffic_medium, traffic_source, traffic_name)))::INTEGER AS depth,
    traffic_medium, traffic_source, traffic_name, count(*) AS measurements,
    count(DISTINCT user_pseudo_id) AS visitors, quantile_disc(metric_value, 0.75) AS p75,
    count(*) FILTER (rating = 'good') / count(*) AS good_share
FROM $rated_measurements
GROUP BY metric_name, ROLLUP (traffic_medium, traffic_source, traffic_name)
