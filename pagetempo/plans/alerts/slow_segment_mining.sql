WITH segments AS (
    SELECT metric_name, country, device_category, device_os, traffic_medium, page_path,
        (5 - bit_count(grouping(country, device_category, device_os, traffic_medium, page_path)))::INTEGER
            AS attributes,
        count(*) AS measurements, count(*) FILTER (rating = 'poor') AS poor
    FROM $rated_measurements
    GROUP BY metric_name, CUBE (country, device_category, device_os, traffic_medium, page_path)
)
SELECT s.*, s.poor / s.measurements / (total.poor / total.measurements) AS lift
FROM segments s JOIN segments total ON total.metric_name = s.metric_name AND total.attributes = 0
WHERE s.attributes BETWEEN 1 AND 3
    AND list_count([s.country, s.device_category, s.device_os, s.traffic_medium, s.page_path]) = s.attributes
    AND s.measurements >= 20 AND s.measurements * 200 >= total.measurements AND s.poor > 0
    AND s.poor * total.measurements >= 2 * total.poor * s.measurements
