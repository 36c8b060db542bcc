-- Numbered warning, error and recommendation rows per dataset.
, items AS (
    SELECT m.dataset_id, 1 AS grp, m.ix AS sub, 'warning' AS type,
           'Column ''' || m.column_name || ''' has ' || m.m || ' missing values (' || (round(m.m / m.total_rows * 100, 2))::VARCHAR || '%)' AS message
    FROM misses m WHERE m.m > 0
    UNION ALL SELECT dataset_id, 2, 0, 'warning', 'Dataset contains ' || duplicate_rows || ' duplicate row(s)' FROM findings WHERE duplicate_rows > 0
    UNION ALL SELECT dataset_id, 3, generate_subscripts(empty_columns, 1), 'error', 'Column ''' || unnest(empty_columns) || ''' is completely empty' FROM findings
    UNION ALL SELECT dataset_id, 4, generate_subscripts(twin_sets, 1), 'error', 'Duplicate columns detected: ' || array_to_string(unnest(twin_sets), ', ') FROM findings
    UNION ALL SELECT dataset_id, 5, 1, 'recommendation', 'Consider filling or removing missing values during preprocessing' FROM findings WHERE len(missing_columns) > 0
    UNION ALL SELECT dataset_id, 5, 2, 'recommendation', 'Consider removing duplicate rows to avoid bias' FROM findings WHERE duplicate_rows > 0
    UNION ALL SELECT dataset_id, 5, 3, 'recommendation', 'Consider removing empty columns as they provide no information' FROM findings WHERE len(empty_columns) > 0
    UNION ALL SELECT dataset_id, 5, 4, 'recommendation', 'Consider removing duplicate columns to reduce redundancy' FROM findings WHERE len(twin_sets) > 0
)
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY grp, sub)::INTEGER AS seq, type, message FROM items
