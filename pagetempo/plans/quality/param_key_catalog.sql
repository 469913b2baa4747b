WITH entries AS (
    SELECT event_id, event_date, event_name, unnest(event_params, recursive := true)
    FROM (SELECT *, row_number() OVER () AS event_id FROM daily_events)
)
SELECT event_name, key AS param_key, count(*) AS entries, count(DISTINCT event_id) AS events,
    count(string_value) AS string_entries, count(int_value) AS int_entries, count(float_value) AS float_entries,
    count(double_value) AS double_entries,
    count(*) FILTER (string_value IS NULL AND coalesce(int_value, float_value, double_value) IS NULL) AS empty_entries,
    min(event_date) AS first_shard, max(event_date) AS last_shard
FROM entries
GROUP BY ALL
