WITH source AS (SELECT * FROM daily_events ANTI JOIN erasure_requests USING (user_pseudo_id))
SELECT * FROM $web_vitals_summary
