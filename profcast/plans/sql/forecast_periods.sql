-- Best run's future values as numbered periods.
SELECT b.job_id, p.step::INTEGER AS step, 'Period ' || p.step AS period, round(p.predicted, 4) AS value
FROM best b JOIN s USING (run_id) JOIN pts p ON p.run_id = b.run_id AND p.split = 'future' AND p.step <= s.horizon
