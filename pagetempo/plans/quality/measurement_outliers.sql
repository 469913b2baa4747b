WITH compared AS (
    SELECT *, quantile_disc(metric_value, 0.25) OVER peers AS p25, quantile_disc(metric_value, 0.75) OVER peers AS p75
    FROM $measurements
    WINDOW peers AS (PARTITION BY metric_name, device_category)
)
SELECT ga_session_id, metric_id, metric_name, device_category, page_path, metric_value,
    p75 + 10 * (p75 - p25) AS upper_fence, if(metric_value < 0, 'negative', 'extreme') AS reason
FROM compared
WHERE metric_value < 0 OR metric_value > upper_fence
