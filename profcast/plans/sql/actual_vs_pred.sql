-- Test actuals and predictions of successful runs.
SELECT run_id, step::INTEGER AS step, period_at, period_index, actual, predicted, predicted - actual AS error
FROM pts WHERE split = 'test' AND run_id IN (SELECT run_id FROM model_runs WHERE status = 'success')
