-- Measurements of the metrics that have limits, with these limits and their rating.
SELECT *,
    CASE WHEN metric_value <= good_max THEN 'good' WHEN metric_value > poor_above THEN 'poor'
        ELSE 'needs_improvement' END AS rating
FROM $measurements JOIN metric_thresholds USING (metric_name)
