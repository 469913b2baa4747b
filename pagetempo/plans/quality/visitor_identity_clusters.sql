WITH RECURSIVE accounts AS (
    SELECT DISTINCT user_pseudo_id, nullif(user_id, '') AS account FROM daily_events WHERE user_pseudo_id IS NOT NULL
), reached AS (
    SELECT user_pseudo_id, user_pseudo_id AS other FROM accounts
    UNION
    SELECT reached.user_pseudo_id, b.user_pseudo_id
    FROM reached JOIN accounts a ON a.user_pseudo_id = other JOIN accounts b ON a.account = b.account
), members AS (
    SELECT user_pseudo_id, min(other) AS person_id, count(*) AS person_visitors FROM reached GROUP BY ALL
), owned AS (
    SELECT person_id, count(DISTINCT account) AS person_accounts
    FROM members JOIN accounts USING (user_pseudo_id)
    GROUP BY ALL
), speeds AS (
    SELECT person_id, quantile_disc(metric_value, 0.75) AS person_lcp_p75
    FROM members JOIN $measurements USING (user_pseudo_id)
    WHERE metric_name = 'LCP'
    GROUP BY ALL
)
SELECT * FROM members JOIN owned USING (person_id) LEFT JOIN speeds USING (person_id)
