WITH cells AS (
    UNPIVOT (SELECT * FROM $flat_events WHERE is_kept AND ga_session_id IS NOT NULL)
    ON event_name, country, device_category, device_os, traffic_medium, traffic_name, traffic_source, page_path,
        debug_target, user_pseudo_id
    INTO NAME column_name VALUE cell
)
SELECT ga_session_id, metric_id, column_name, count(DISTINCT cell) AS distinct_values, min(cell) AS smallest_value,
    max(cell) AS largest_value
FROM cells
GROUP BY ALL
HAVING distinct_values > 1
