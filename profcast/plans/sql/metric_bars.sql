-- Metrics and fit time of ranked runs in long form.
SELECT job_id, run_id, model, metric, value FROM (
    SELECT job_id, run_id, model, 'rmse' AS metric, rmse AS value FROM ranked
    UNION ALL SELECT job_id, run_id, model, 'mae', mae FROM ranked
    UNION ALL SELECT job_id, run_id, model, 'mape', mape FROM ranked
    UNION ALL SELECT job_id, run_id, model, 'r2', r2 FROM ranked
    UNION ALL SELECT job_id, run_id, model, 'time', coalesce(fit_seconds, 0.0) FROM ranked
)
