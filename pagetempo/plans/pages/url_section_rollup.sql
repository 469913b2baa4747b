WITH split AS (
    SELECT *, string_split(split_part(regexp_replace(page_path, '^https?://', ''), '#', 1), '/') AS raw
    FROM $measurements
    WHERE regexp_matches(page_path, '^https?://')
), cleaned AS (
    SELECT *,
        [translate(raw[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')]
            || list_filter(raw[2:], lambda piece: piece <> '') AS pieces
    FROM split
)
SELECT array_to_string(pieces[:depth + 1], '/') AS section, metric_name, depth::INTEGER AS depth,
    count(*) AS measurements, count(DISTINCT page_path) AS pages, quantile_disc(metric_value, 0.75) AS p75
FROM (SELECT *, unnest(range(len(pieces))) AS depth FROM cleaned)
GROUP BY ALL
