-- Newest report of each kind per dataset.
SELECT dataset_id, kind, report_id, status, mode, created_at, reports::BIGINT AS reports FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, kind ORDER BY created_at DESC, report_id DESC) AS k,
           count(*) OVER (PARTITION BY dataset_id, kind) AS reports
    FROM run_reports
) WHERE k = 1
