-- One assembled report row per dataset.
, v AS (SELECT * FROM lt WHERE kind = 'validation'),
c AS (SELECT * FROM lt WHERE kind = 'comparison'),
pj AS (
    SELECT dataset_id, status, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM v
),
q AS (
    SELECT dataset_id, lower(status) AS vs,
        CASE WHEN json_type(j, '$.duplicate_rows') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.duplicate_rows')::BIGINT ELSE 0 END AS dup,
        CASE WHEN json_type(j, '$.missing_values') = 'ARRAY' THEN
            coalesce((SELECT sum(CASE WHEN json_type(e, '$.count') IN ('BIGINT', 'UBIGINT') THEN (e->>'$.count')::BIGINT ELSE 0 END)
                      FROM (SELECT unnest(from_json(j->'$.missing_values', '["JSON"]')) AS e)), 0) ELSE 0 END AS miss,
        CASE WHEN json_type(j, '$.empty_columns') = 'ARRAY' THEN json_array_length(j, '$.empty_columns') ELSE 0 END AS empties
    FROM pj
)
SELECT d.dataset_id, d.user_id, d.file_name, coalesce(q.vs, 'pending') AS validation_status,
    (SELECT created_at FROM lt WHERE lt.dataset_id = d.dataset_id AND kind = 'eda') AS eda_at,
    (SELECT created_at FROM lt WHERE lt.dataset_id = d.dataset_id AND kind = 'preprocessing') AS preprocessing_at,
    (SELECT created_at FROM lt WHERE lt.dataset_id = d.dataset_id AND kind = 'forecast') AS forecast_at,
    c.created_at AS comparison_at,
    CASE WHEN json_valid(c.payload) AND json_type(c.payload::JSON, '$.best_model') = 'VARCHAR' THEN c.payload::JSON->>'$.best_model' END AS best_model,
    (CASE WHEN q.vs = 'completed' THEN greatest(0, 100 - CASE WHEN q.dup > 0 THEN 10 ELSE 0 END - least(20, q.miss // 10)
        - CASE WHEN q.empties > 0 THEN 15 ELSE 0 END) ELSE 0 END)::INTEGER AS quality
FROM datasets d LEFT JOIN q USING (dataset_id) LEFT JOIN c ON c.dataset_id = d.dataset_id
