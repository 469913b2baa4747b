SELECT user_pseudo_id, batch_page_id, started_at, page_path, device_category, navigation_type, lcp, fid, cls, inp, ttfb
FROM $page_loads
WHERE has_vital
