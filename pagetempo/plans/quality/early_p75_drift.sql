WITH early AS (
    WITH source AS (SELECT * FROM intraday_events SEMI JOIN daily_events USING (event_date))
    SELECT day, metric_name, count(*) AS n, quantile_disc(metric_value, 0.75) AS p75 FROM $measurements GROUP BY ALL
), settled AS (
    WITH source AS (SELECT * FROM daily_events SEMI JOIN intraday_events USING (event_date))
    SELECT day, metric_name, count(*) AS n, quantile_disc(metric_value, 0.75) AS p75 FROM $measurements GROUP BY ALL
)
SELECT day, metric_name, coalesce(early.n, 0) AS early_measurements, coalesce(settled.n, 0) AS final_measurements,
    early.p75 AS early_p75, settled.p75 AS final_p75, settled.p75 - early.p75 AS p75_drift
FROM early FULL JOIN settled USING (day, metric_name)
