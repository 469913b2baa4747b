WITH checks AS (
    SELECT c.day + 1 AS run_date, metric_name, count(*) AS measurements, quantile_disc(metric_value, 0.75) AS p75,
        good_max, p75 > good_max AS alert
    FROM $measured_days c JOIN $rated_measurements m ON m.day BETWEEN c.day - 6 AND c.day
    GROUP BY c.day, metric_name, good_max
)
SELECT today.*, today.alert AND NOT coalesce(earlier.alert, false) AS newly_raised
FROM checks today
LEFT JOIN checks earlier ON earlier.metric_name = today.metric_name AND earlier.run_date = today.run_date - 1
