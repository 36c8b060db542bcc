, d AS (
    SELECT dataset_id, series_code, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY dataset_id, series_code ORDER BY ts) AS diff
    FROM op WHERE ts IS NOT NULL AND sales_x IS NOT NULL
),
s AS (
    SELECT dataset_id, series_code, count(*) AS n, count(DISTINCT diff) AS kinds, min(diff) AS dmin, max(diff) AS dmax
    FROM d GROUP BY ALL
),
f AS (
    SELECT dataset_id, series_code,
        CASE WHEN n < 3 OR dmin = 0 OR kinds <> 1 THEN 'Irregular'
             WHEN dmax % 86400000000 = 0 THEN CASE dmax // 86400000000 WHEN 1 THEN 'D' WHEN 7 THEN 'W' ELSE (dmax // 86400000000) || 'D' END
             WHEN dmax % 3600000000 = 0 THEN CASE dmax // 3600000000 WHEN 1 THEN 'h' ELSE (dmax // 3600000000) || 'h' END
             WHEN dmax % 60000000 = 0 THEN CASE dmax // 60000000 WHEN 1 THEN 'min' ELSE (dmax // 60000000) || 'min' END
             ELSE CASE dmax // 1000000 WHEN 1 THEN 's' ELSE (dmax // 1000000) || 's' END END AS frequency
    FROM s
),
f2 AS (
    SELECT a.dataset_id, a.series_code, coalesce(f.frequency, 'Irregular') AS frequency
    FROM (SELECT DISTINCT dataset_id, series_code FROM op) a LEFT JOIN f USING (dataset_id, series_code)
)
