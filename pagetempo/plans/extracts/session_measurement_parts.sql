WITH numbered AS (
    SELECT *,
        (row_number() OVER (PARTITION BY ga_session_id, day ORDER BY event_timestamp, metric_id NULLS FIRST) - 1) // 100
            AS part
    FROM $measurements
)
SELECT ga_session_id, day, part, user_type, session_engagement, count(*) AS measurement_count,
    list(
        struct_pack(event_timestamp, metric_id, metric_name, metric_value, page_path)
        ORDER BY event_timestamp, metric_id NULLS FIRST
    ) AS measurements
FROM numbered
GROUP BY ALL
