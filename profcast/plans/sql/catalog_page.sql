-- First catalog page per user.
SELECT user_id, pos::INTEGER AS pos, dataset_id, file_name, file_size, upload_date, total::BIGINT AS total FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY upload_date DESC, dataset_id DESC) AS pos,
           count(*) OVER (PARTITION BY user_id) AS total
    FROM datasets
) WHERE pos BETWEEN 1 AND 20
