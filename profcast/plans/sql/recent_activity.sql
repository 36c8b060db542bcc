-- Ten latest activity entries per user.
SELECT user_id, pos::INTEGER AS pos, log_id, dataset_id, action, entity_type, details, logged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY logged_at DESC, log_id DESC) AS pos
    FROM (SELECT DISTINCT * FROM activity_log)
) WHERE pos <= 10
