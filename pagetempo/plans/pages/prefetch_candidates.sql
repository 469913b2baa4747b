WITH steps AS (
    SELECT page_path AS to_page, lcp,
        lag(page_path) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY started_at, batch_page_id) AS from_page
    FROM $page_loads
    WHERE ga_session_id IS NOT NULL AND started_at IS NOT NULL AND page_path IS NOT NULL
)
SELECT from_page, (row_number() OVER (PARTITION BY from_page ORDER BY count(*) DESC, to_page))::INTEGER AS next_rank,
    to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability,
    quantile_disc(lcp, 0.75) AS lcp_p75
FROM steps
WHERE from_page <> to_page
GROUP BY from_page, to_page
QUALIFY next_rank <= 3
