-- Every day from the first to the last that has a measurement.
SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
FROM $measurements
