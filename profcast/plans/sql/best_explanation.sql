-- One sentence per job on why its best model won.
, one AS (SELECT job_id, model, rmse, mae, r2 FROM ranked WHERE rank = 1),
two AS (SELECT job_id, model AS m2, rmse AS rmse2 FROM ranked WHERE rank = 2)
SELECT j.job_id,
    CASE WHEN one.model IS NULL THEN 'No successful models to evaluate.'
         ELSE array_to_string(list_filter([
            one.model || ' is the best performing model.',
            'Lowest RMSE: ' || printf('%.4f', round(one.rmse::DECIMAL(38, 12), 4)),
            CASE WHEN one.mae IS NOT NULL THEN 'Lowest MAE: ' || printf('%.4f', round(one.mae::DECIMAL(38, 12), 4)) END,
            CASE WHEN one.r2 IS NOT NULL THEN 'Highest R²: ' || printf('%.4f', round(one.r2::DECIMAL(38, 12), 4)) END,
            CASE WHEN two.rmse2 IS NOT NULL AND two.rmse2 <> 0 THEN printf('%.1f', round(((two.rmse2 - one.rmse) / two.rmse2 * 100)::DECIMAL(38, 12), 1)) || '% better RMSE than runner-up (' || two.m2 || ').' END
         ], lambda x: x IS NOT NULL), '. ') END AS explanation
FROM (SELECT DISTINCT job_id FROM model_runs) j LEFT JOIN one USING (job_id) LEFT JOIN two USING (job_id)
