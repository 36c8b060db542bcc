-- Minutes from first upload to last report view per user and dataset.
WITH a AS (
    SELECT user_id, dataset_id,
           min(logged_at) FILTER (WHERE action = 'uploaded_dataset') AS first_upload,
           max(logged_at) FILTER (WHERE action = 'viewed_report') AS last_view
    FROM activity_log WHERE dataset_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, dataset_id, first_upload, last_view,
       round((epoch_us(last_view) - epoch_us(first_upload)) / 60000000.0, 1) AS minutes
FROM a
