SELECT ga_session_id, day, user_type, session_engagement, count(*) AS measurement_count,
    list(
        struct_pack(event_timestamp, metric_id, metric_name, metric_value, page_path)
        ORDER BY event_timestamp, metric_id NULLS FIRST
    ) AS measurements
FROM $measurements
GROUP BY ALL
