-- One validation report per dataset.
SELECT dataset_id, total_rows::BIGINT AS total_rows, missing_columns, duplicate_rows::BIGINT AS duplicate_rows,
       empty_columns, len(twin_sets)::INTEGER AS twin_groups, date_columns,
       ['sales', 'price', 'list_price', 'quantity', 'discount', 'promo'] AS numeric_columns,
       round((10 - len(empty_columns) - len(twin_sets)) * 10.0, 1) AS score, 'completed' AS status
FROM findings
