WITH metrics AS (
    SELECT page_path, device_category, metric_name, count(*) AS n, quantile_disc(metric_value, 0.75) AS p75,
        CASE WHEN p75 <= good_max THEN 'good' WHEN p75 > poor_above THEN 'poor' ELSE 'needs_improvement' END AS grade
    FROM $rated_measurements
    GROUP BY page_path, device_category, metric_name, good_max, poor_above
    HAVING count(*) >= 5
)
SELECT fid.page_path, fid.device_category, fid.n AS fid_measurements, inp.n AS inp_measurements, fid.p75 AS fid_p75,
    inp.p75 AS inp_p75, fid.grade AS fid_rating, inp.grade AS inp_rating,
    fid.grade = 'good' AND inp.grade <> 'good' AS newly_failing
FROM metrics fid
JOIN metrics inp ON fid.page_path = inp.page_path AND fid.device_category IS NOT DISTINCT FROM inp.device_category
WHERE fid.metric_name = 'FID' AND inp.metric_name = 'INP'
