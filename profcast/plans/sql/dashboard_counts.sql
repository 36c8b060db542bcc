-- Dashboard figures per user.
SELECT a.user_id,
    (SELECT count(*) FROM datasets d WHERE d.user_id = a.user_id)::BIGINT AS datasets,
    (SELECT count(*) FROM run_reports r JOIN datasets d USING (dataset_id) WHERE d.user_id = a.user_id AND r.kind = 'validation' AND r.status = 'completed')::BIGINT AS validated,
    (SELECT count(*) FROM run_reports r JOIN datasets d USING (dataset_id) WHERE d.user_id = a.user_id AND r.kind = 'eda')::BIGINT AS eda_reports,
    (SELECT count(*) FROM run_reports r JOIN datasets d USING (dataset_id) WHERE d.user_id = a.user_id AND r.kind = 'forecast')::BIGINT AS forecast_reports,
    (SELECT count(*) FROM analysis_history h WHERE h.user_id = a.user_id)::BIGINT AS analyses
FROM accounts a
