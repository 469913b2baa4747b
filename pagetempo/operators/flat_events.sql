-- Each event of `source` with its parameters and nested fields as columns.
WITH looked_up AS (
    SELECT *,
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value AS session,
        list_filter(event_params, lambda p: p.key = 'metric_id')[1].value AS id,
        list_filter(event_params, lambda p: p.key = 'metric_value')[1].value AS reported,
        list_filter(event_params, lambda p: p.key = 'metric_delta')[1].value AS delta,
        list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value AS engaged,
        list_filter(event_params, lambda p: p.key = 'page_location')[1].value AS address,
        list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value AS referrer
    FROM source
)
SELECT event_date, event_timestamp, make_timestamp(event_timestamp) AS event_time, event_name,
    user_pseudo_id, user_id, batch_page_id,
    session.int_value AS ga_session_id,
    id.string_value AS metric_id,
    coalesce(reported.double_value, reported.int_value) AS metric_value,
    CASE WHEN isfinite(metric_value) THEN if(event_name = 'LCP', metric_value / 1000, metric_value) END AS finite_value,
    coalesce(delta.double_value, delta.int_value) AS metric_delta,
    coalesce(engaged.double_value, engaged.int_value, try_cast(engaged.string_value AS DECIMAL(38, 9))::DOUBLE)
        AS session_engaged,
    nullif(regexp_extract(address.string_value, '^[^?]*'), '') AS page_path,
    nullif(regexp_extract(referrer.string_value, '^[^?]*'), '') AS referrer_path,
    list_filter(event_params, lambda p: p.key = 'debug_target')[1].value.string_value AS debug_target,
    list_filter(event_params, lambda p: p.key = 'navigation_type')[1].value.string_value AS navigation_type,
    list_filter(event_params, lambda p: p.key = 'connection_type')[1].value.string_value AS connection_type,
    list_filter(event_params, lambda p: p.key = 'experiment_variant')[1].value.string_value AS experiment_variant,
    geo.country AS country,
    device.category AS device_category,
    device.operating_system AS device_os,
    device.web_info.browser AS browser,
    looked_up.traffic_source.medium AS traffic_medium,
    looked_up.traffic_source.name AS traffic_name,
    looked_up.traffic_source.source AS traffic_source,
    ecommerce.purchase_revenue AS purchase_revenue,
    ecommerce.transaction_id AS transaction_id,
    coalesce(event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB'), false) AS is_vital,
    is_vital OR coalesce(event_name IN ('first_visit', 'purchase'), false) AS is_kept
FROM looked_up
