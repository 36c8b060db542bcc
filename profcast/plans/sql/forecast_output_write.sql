-- Best run's future value of every horizon step per job.
SELECT b.job_id, b.run_id, s.model, g.range::INTEGER AS step, p.period_at, p.period_index, p.predicted AS forecast
FROM best b JOIN s USING (run_id), range(1, 366) g
LEFT JOIN pts p ON p.run_id = b.run_id AND p.split = 'future' AND p.step = g.range
WHERE g.range <= s.horizon
