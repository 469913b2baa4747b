-- Five rows per page load, one for each metric; the value is null if it was not reported.
SELECT *, unnest(['LCP', 'FID', 'CLS', 'INP', 'TTFB']) AS metric_name, unnest([lcp, fid, cls, inp, ttfb]) AS value
FROM $page_loads
