-- Nine-column display table of every job's ranking.
, mc AS (
    SELECT job_id, run_id, model, category, status, mae, rmse, mape, r2, rank FROM ranked
    UNION ALL SELECT job_id, run_id, model, category, status, mae, rmse, mape, r2, NULL FROM s WHERE status <> 'success'
)
SELECT mc.job_id, mc.run_id, CASE WHEN rank IS NULL THEN '-' ELSE '#' || rank END AS rank_label, model AS model_name,
    category, mc.status,
    coalesce(printf('%.4f', round(mae::DECIMAL(38, 12), 4)), 'N/A') AS mae,
    coalesce(printf('%.4f', round(rmse::DECIMAL(38, 12), 4)), 'N/A') AS rmse,
    coalesce(printf('%.2f', round(mape::DECIMAL(38, 12), 2)) || '%', 'N/A') AS mape,
    coalesce(printf('%.4f', round(r2::DECIMAL(38, 12), 4)), 'N/A') AS r2_score,
    coalesce(printf('%.2f', round(m.fit_seconds::DECIMAL(38, 12), 2)) || 's', 'N/A') AS training_time
FROM mc JOIN model_runs m USING (run_id)
