-- Completed workflow steps of every dataset.
WITH v AS (
    SELECT * FROM run_reports WHERE kind = 'validation'
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY created_at DESC, report_id DESC) = 1
)
SELECT d.dataset_id, s.step::INTEGER AS step,
    CASE s.step
        WHEN 2 THEN coalesce((SELECT v.status = 'completed' FROM v WHERE v.dataset_id = d.dataset_id), false)
        WHEN 3 THEN EXISTS (SELECT 1 FROM run_reports r WHERE r.dataset_id = d.dataset_id AND r.kind = 'eda')
        WHEN 4 THEN EXISTS (SELECT 1 FROM run_reports r WHERE r.dataset_id = d.dataset_id AND r.kind = 'preprocessing')
        WHEN 5 THEN EXISTS (SELECT 1 FROM run_reports r WHERE r.dataset_id = d.dataset_id AND r.kind = 'forecast')
        ELSE true END AS done
FROM datasets d, (SELECT range AS step FROM range(2, 7)) s
