-- Runs with registry name, category and test metrics (shared by the comparison oracles).
WITH r AS (
    SELECT *, CASE lower(trim(model_name))
            WHEN 'arima' THEN 'ARIMA' WHEN 'sarima' THEN 'SARIMA' WHEN 'exponentialsmoothing' THEN 'ExponentialSmoothing'
            WHEN 'linearregression' THEN 'LinearRegression' WHEN 'randomforest' THEN 'RandomForest'
            WHEN 'xgboost' THEN 'XGBoost' WHEN 'lstm' THEN 'LSTM' ELSE trim(model_name) END AS model
    FROM model_runs
),
r2 AS (
    SELECT *, CASE model WHEN 'ARIMA' THEN 1 WHEN 'SARIMA' THEN 2 WHEN 'ExponentialSmoothing' THEN 3
            WHEN 'LinearRegression' THEN 4 WHEN 'RandomForest' THEN 5 WHEN 'XGBoost' THEN 6 WHEN 'LSTM' THEN 7 ELSE 8 END AS ix,
        CASE WHEN model IN ('ARIMA', 'SARIMA', 'ExponentialSmoothing') THEN 'Traditional'
             WHEN model IN ('LinearRegression', 'RandomForest', 'XGBoost') THEN 'Machine Learning'
             WHEN model = 'LSTM' THEN 'Deep Learning' ELSE 'Unknown' END AS category
    FROM r
),
pts AS (SELECT DISTINCT run_id, split, step, period_at, period_index, actual, predicted FROM forecast_points),
m AS (
    SELECT run_id, avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
           avg(abs((actual - predicted) / (actual + 1e-10))) * 100 AS mape,
           sum((actual - predicted) ^ 2) AS sse, var_pop(actual) * count(*) AS sst
    FROM pts WHERE split = 'test' AND actual IS NOT NULL AND NOT isnan(actual) AND predicted IS NOT NULL AND NOT isnan(predicted)
    GROUP BY run_id
),
s AS (
    SELECT r2.*, round(m.mae, 4) + 0.0 AS mae, round(m.rmse, 4) + 0.0 AS rmse, round(m.mape, 4) + 0.0 AS mape,
           round(CASE WHEN m.sst = 0 THEN CASE WHEN m.sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - m.sse / m.sst END, 4) + 0.0 AS r2
    FROM r2 LEFT JOIN m USING (run_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY rmse, mae NULLS LAST, r2 DESC NULLS LAST, ix, run_id) AS rank
    FROM s WHERE status = 'success' AND rmse IS NOT NULL
),
best AS (
    SELECT job_id, arg_min(run_id, (rmse IS NULL, coalesce(rmse, 0), ix, run_id)) AS run_id
    FROM s WHERE status = 'success' GROUP BY job_id
)
