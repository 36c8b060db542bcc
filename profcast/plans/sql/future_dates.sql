-- The thirty days after the last point of every series.
, l AS (SELECT dataset_id, series_code, max(t) AS last FROM pts WHERE n >= 10 GROUP BY ALL)
SELECT dataset_id, series_code, range::INTEGER AS step, last + range * INTERVAL 1 DAY AS t FROM l, range(1, 31)
