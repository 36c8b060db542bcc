-- Five newest history entries per user.
SELECT user_id, pos::INTEGER AS pos, history_id, dataset_id, dataset_name, best_model, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, history_id DESC) AS pos FROM analysis_history
) WHERE pos <= 5
