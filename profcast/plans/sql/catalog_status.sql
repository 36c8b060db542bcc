-- Latest validation status of every dataset.
SELECT d.dataset_id, d.user_id, coalesce(v.status, 'pending') AS status, v.created_at AS validated_at
FROM datasets d LEFT JOIN (
    SELECT * FROM run_reports WHERE kind = 'validation'
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY created_at DESC, report_id DESC) = 1
) v USING (dataset_id)
