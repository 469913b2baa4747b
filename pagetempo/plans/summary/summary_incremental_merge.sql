WITH old AS (
    SELECT * FROM $web_vitals_summary
), new AS (
    SELECT * FROM $summary_scheduled_refresh
), pairs AS (
    SELECT old, new,
        CASE
            WHEN old.ga_session_id IS NULL THEN 'insert'
            WHEN new.ga_session_id IS NULL THEN 'delete'
            WHEN struct_update(old, session_revenue := 0) IS DISTINCT FROM struct_update(new, session_revenue := 0)
                THEN 'update'
            WHEN old.session_revenue IS NOT DISTINCT FROM new.session_revenue THEN NULL
            WHEN abs(old.session_revenue - new.session_revenue) <= 0.000001 THEN NULL
            ELSE 'update'
        END AS change_type
    FROM old FULL JOIN new ON old.ga_session_id = new.ga_session_id AND old.metric_id IS NOT DISTINCT FROM new.metric_id
)
SELECT change_type, unnest(if(change_type = 'delete', old, new)) FROM pairs WHERE change_type IS NOT NULL
