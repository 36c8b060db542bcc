WITH lt AS (
    SELECT * FROM run_reports QUALIFY row_number() OVER (PARTITION BY dataset_id, kind ORDER BY created_at DESC, report_id DESC) = 1
)
