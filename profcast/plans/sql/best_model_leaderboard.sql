-- How often each model was best per user.
SELECT user_id, best_model, wins::BIGINT AS wins,
       row_number() OVER (PARTITION BY user_id ORDER BY wins DESC, best_model)::INTEGER AS pos
FROM (SELECT user_id, best_model, count(*) AS wins FROM analysis_history WHERE best_model IS NOT NULL GROUP BY ALL)
