-- Each registry model's predictions per job, or why they cannot be shown.
, reg AS (SELECT unnest(['ARIMA', 'SARIMA', 'ExponentialSmoothing', 'LinearRegression', 'RandomForest', 'XGBoost', 'LSTM']) AS model),
lr AS (SELECT * FROM r2 QUALIFY row_number() OVER (PARTITION BY job_id, model ORDER BY created_at DESC, run_id DESC) = 1),
g AS (
    SELECT j.job_id, reg.model, lr.run_id, lr.status FROM (SELECT DISTINCT job_id FROM model_runs) j CROSS JOIN reg
    LEFT JOIN lr ON lr.job_id = j.job_id AND lr.model = reg.model
)
SELECT g.job_id, g.model, g.run_id,
    CASE WHEN g.run_id IS NULL THEN 'Model "' || g.model || '" not found.'
         WHEN g.status <> 'success' THEN 'Model "' || g.model || '" did not complete successfully.' END AS error,
    CASE WHEN g.run_id IS NOT NULL AND g.status = 'success' THEN coalesce((SELECT list(predicted ORDER BY step) FROM pts p WHERE p.run_id = g.run_id AND p.split = 'test'), []) END AS test_predictions,
    CASE WHEN g.run_id IS NOT NULL AND g.status = 'success' THEN coalesce((SELECT list(predicted ORDER BY step) FROM pts p WHERE p.run_id = g.run_id AND p.split = 'future'), []) END AS future_predictions
FROM g
