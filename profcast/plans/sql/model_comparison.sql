-- Metrics, category, rank and failure reason of every run.
SELECT job_id, run_id, model, category, status, mae, rmse, mape, r2, rank::INTEGER AS rank, NULL::VARCHAR AS reason FROM ranked
UNION ALL
SELECT job_id, run_id, model, category, status, mae, rmse, mape, r2, NULL::INTEGER, coalesce(error_message, 'Unknown error')
FROM s WHERE status <> 'success'
