-- Each dumped line with its status and, if it is accepted, the fields of its event.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS document FROM export_lines
), judged AS (
    SELECT *, document ->> 'event_timestamp' AS time,
        CASE
            WHEN line IS NULL OR regexp_full_match(line, ' *') THEN 'blank'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN (document ->> 'event_name') IS NULL THEN 'no_name'
            WHEN NOT regexp_full_match(time, '[+-]?[0-9]+') THEN 'bad_time'
            WHEN time IS NOT NULL AND try_cast(time AS BIGINT) IS NULL THEN 'bad_time'
            ELSE 'accepted'
        END AS status
    FROM documents
)
SELECT line_id, property_code, shard_name, status,
    unnest(from_json(CASE WHEN status = 'accepted' THEN document END, '{
        "event_date": "VARCHAR", "event_timestamp": "BIGINT", "event_name": "VARCHAR",
        "event_params": [
            {"key": "VARCHAR", "value": {"string_value": "VARCHAR", "int_value": "BIGINT", "double_value": "DOUBLE"}}
        ],
        "user_pseudo_id": "VARCHAR", "user_id": "VARCHAR", "batch_page_id": "BIGINT",
        "device": {"category": "VARCHAR", "operating_system": "VARCHAR", "web_info": {"browser": "VARCHAR"}},
        "geo": {"country": "VARCHAR"},
        "traffic_source": {"name": "VARCHAR", "medium": "VARCHAR", "source": "VARCHAR"},
        "ecommerce": {"purchase_revenue": "DOUBLE", "transaction_id": "VARCHAR"}
    }'))
FROM judged
