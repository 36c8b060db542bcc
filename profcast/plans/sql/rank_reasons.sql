-- Why each ranked run holds its place relative to the winner.
, lead AS (SELECT job_id, model AS b_model, rmse AS b_rmse, r2 AS b_r2 FROM ranked WHERE rank = 1),
ext AS (SELECT job_id, min(mae) AS min_mae, max(r2) AS max_r2, bool_or(mae IS NULL) AS null_mae, bool_or(r2 IS NULL) AS null_r2 FROM ranked GROUP BY job_id),
parts AS (
    SELECT r.job_id, r.run_id, r.rank,
        CASE WHEN r.rank = 1 THEN list_filter([
                'Lowest RMSE among all models',
                CASE WHEN r.mae IS NOT NULL AND NOT e.null_mae AND r.mae <= e.min_mae THEN 'Best MAE score' END,
                CASE WHEN r.r2 IS NOT NULL AND NOT e.null_r2 AND r.r2 >= e.max_r2 THEN 'Highest R² score' END], lambda x: x IS NOT NULL)
             ELSE list_filter([
                CASE WHEN l.b_rmse <> 0 THEN 'RMSE ' || printf('%.1f', round(((r.rmse - l.b_rmse) / l.b_rmse * 100)::DECIMAL(38, 12), 1)) || '% higher than ' || l.b_model END,
                CASE WHEN r.r2 IS NOT NULL AND l.b_r2 IS NOT NULL THEN 'R² ' || printf('%.4f', round((l.b_r2 - r.r2)::DECIMAL(38, 12), 4)) || ' lower than ' || l.b_model END],
                lambda x: x IS NOT NULL) END AS p
    FROM ranked r JOIN lead l USING (job_id) JOIN ext e USING (job_id)
)
SELECT job_id, run_id, rank::INTEGER AS rank, CASE WHEN len(p) = 0 THEN 'Ranked by RMSE' ELSE array_to_string(p, '; ') END AS reason
FROM parts
