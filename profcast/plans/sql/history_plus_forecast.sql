-- Observed test values followed by the best model's future values per job.
, hp AS (
    SELECT b.job_id, 0 AS k, 'actual' AS kind, p.step, p.period_at, p.period_index, p.actual AS value
    FROM best b JOIN pts p ON p.run_id = b.run_id AND p.split = 'test' AND p.actual IS NOT NULL
    UNION ALL
    SELECT b.job_id, 1, 'forecast', p.step, p.period_at, p.period_index, p.predicted
    FROM best b JOIN s USING (run_id) JOIN pts p ON p.run_id = b.run_id AND p.split = 'future' AND p.step <= s.horizon
)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY k, step)::INTEGER AS seq, kind, step::INTEGER AS step,
       period_at, period_index, value
FROM hp
