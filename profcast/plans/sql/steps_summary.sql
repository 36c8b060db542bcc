-- Six workflow steps per dataset with a short detail each.
SELECT d.dataset_id, s.number::INTEGER AS number, s.name,
    CASE s.number
        WHEN 1 THEN 'Dataset: ' || coalesce(d.file_name, 'N/A')
        WHEN 2 THEN 'Status: ' || coalesce((SELECT status FROM lt WHERE lt.dataset_id = d.dataset_id AND kind = 'validation'), 'N/A')
        WHEN 3 THEN 'Mode: ' || coalesce((SELECT mode FROM lt WHERE lt.dataset_id = d.dataset_id AND kind = 'eda'), 'N/A')
        WHEN 4 THEN 'Mode: ' || coalesce((SELECT mode FROM lt WHERE lt.dataset_id = d.dataset_id AND kind = 'preprocessing'), 'N/A')
        WHEN 5 THEN 'Model: ' || coalesce((SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON, '$.model_name') = 'VARCHAR'
                                                  THEN payload::JSON->>'$.model_name' END
                                           FROM lt WHERE lt.dataset_id = d.dataset_id AND kind = 'forecast'), 'N/A')
        ELSE 'Report generated' END AS detail
FROM datasets d, (VALUES (1, 'Upload'), (2, 'Validation'), (3, 'EDA'), (4, 'Preprocessing'), (5, 'Forecasting'), (6, 'Reports')) s(number, name)
