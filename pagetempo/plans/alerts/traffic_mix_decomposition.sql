WITH recent AS (
    SELECT *, (SELECT max(day) FROM $measurements) - day AS age FROM $rated_measurements
), segments AS (
    SELECT metric_name, device_category, country,
        count(*) FILTER (age >= 14) / nullif(sum(count(*) FILTER (age >= 14)) OVER metric, 0) AS weight_0,
        count(*) FILTER (age < 14) / nullif(sum(count(*) FILTER (age < 14)) OVER metric, 0) AS weight_1,
        coalesce(avg((rating = 'good')::INTEGER) FILTER (age >= 14), avg((rating = 'good')::INTEGER)) AS rate_0,
        coalesce(avg((rating = 'good')::INTEGER) FILTER (age < 14), avg((rating = 'good')::INTEGER)) AS rate_1
    FROM recent
    WHERE age < 28
    GROUP BY 1, 2, 3
    WINDOW metric AS (PARTITION BY metric_name)
)
SELECT *, (weight_1 - weight_0) * (rate_0 + rate_1) / 2 AS mix_effect,
    (rate_1 - rate_0) * (weight_0 + weight_1) / 2 AS rate_effect
FROM segments
WHERE weight_0 IS NOT NULL AND weight_1 IS NOT NULL
