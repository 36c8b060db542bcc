-- Direction and growth of each job's best forecast.
, v AS (
    SELECT b.job_id, list(p.predicted ORDER BY p.step) FILTER (WHERE p.predicted IS NOT NULL AND NOT isnan(p.predicted)) AS vals
    FROM best b JOIN s USING (run_id) LEFT JOIN pts p ON p.run_id = b.run_id AND p.split = 'future' AND p.step <= s.horizon
    GROUP BY b.job_id
),
v2 AS (SELECT job_id, coalesce(vals, []) AS vals, len(coalesce(vals, [])) AS n FROM v)
SELECT job_id,
    CASE WHEN n <= 1 THEN 'stable'
         WHEN list_avg(vals[greatest(n - least(n, 3) + 1, 1):]) > list_avg(vals[1:3]) THEN 'upward' ELSE 'downward' END AS trend,
    CASE WHEN n >= 2 THEN round((vals[n] - vals[1]) / (abs(vals[1]) + 1e-10) * 100, 2) + 0.0 END AS growth_pct
FROM v2
