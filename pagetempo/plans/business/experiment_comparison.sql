WITH variants AS (
    SELECT user_pseudo_id, min(experiment_variant) AS variant
    FROM $flat_events
    GROUP BY ALL
    HAVING count(DISTINCT experiment_variant) = 1
), scores AS (
    SELECT user_pseudo_id, metric_name, variant, quantile_disc(metric_value, 0.5) AS score
    FROM $measurements JOIN variants USING (user_pseudo_id)
    GROUP BY ALL
), duels AS (
    SELECT metric_name, v.variant, count(DISTINCT v.user_pseudo_id) AS n, count(DISTINCT c.user_pseudo_id) AS m,
        quantile_disc(v.score, 0.5) AS median_score, quantile_disc(c.score, 0.5) AS control_median_score,
        count(*) FILTER (v.score < c.score) + count(*) FILTER (v.score = c.score) / 2 AS u
    FROM scores v JOIN scores c USING (metric_name)
    WHERE v.variant <> 'control' AND c.variant = 'control'
    GROUP BY ALL
), ties AS (
    SELECT metric_name, duels.variant, score, count(*) AS t
    FROM duels JOIN scores USING (metric_name)
    WHERE scores.variant IN (duels.variant, 'control')
    GROUP BY ALL
)
SELECT metric_name, variant, n AS visitors, m AS control_visitors, median_score, control_median_score,
    u / (n * m) AS prob_faster,
    CASE WHEN count(*) > 1
        THEN (u - n * m / 2) / sqrt(n * m / 12 * (n + m + 1 - sum(t * t * t - t) / ((n + m) * (n + m - 1))))
    END AS z_score
FROM duels JOIN ties USING (metric_name, variant)
GROUP BY metric_name, variant, n, m, median_score, control_median_score, u
