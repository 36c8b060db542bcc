-- Runs tried, succeeded and failed per job, with the best run's metrics.
SELECT r.job_id, any_value(r.dataset_id) AS dataset_id, count(*)::INTEGER AS models_trained,
    count_if(r.status = 'success')::INTEGER AS succeeded, (count(*) - count_if(r.status = 'success'))::INTEGER AS failed,
    any_value(bs.model) AS best_model, any_value(bs.rmse) AS best_rmse, any_value(bs.mae) AS best_mae,
    any_value(bs.mape) AS best_mape, any_value(bs.r2) AS best_r2,
    any_value(CASE WHEN bs.run_id IS NOT NULL THEN (SELECT count(*) FROM pts p WHERE p.run_id = bs.run_id AND p.split = 'test') END)::INTEGER AS test_points,
    any_value(bs.horizon)::INTEGER AS horizon
FROM model_runs r LEFT JOIN best b USING (job_id) LEFT JOIN s bs ON bs.run_id = b.run_id
GROUP BY r.job_id
