-- Finished workflows without a history row.
SELECT f.dataset_id, f.user_id, d.file_name AS dataset_name, f.completed_at FROM (
    SELECT dataset_id, user_id, max(logged_at) AS completed_at FROM activity_log
    WHERE action = 'workflow_completed' AND dataset_id IS NOT NULL GROUP BY ALL
) f LEFT JOIN datasets d USING (dataset_id)
WHERE NOT EXISTS (SELECT 1 FROM analysis_history h WHERE h.dataset_id = f.dataset_id AND h.user_id = f.user_id)
