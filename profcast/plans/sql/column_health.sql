-- Role, missing share, distinct count, example and severity per data column.
, hd AS (
    SELECT m.dataset_id, m.column_name, m.m AS missing_count, round(m.m / m.total_rows * 100, 2) + 0.0 AS missing_pct,
           m.total_rows, f.date_columns
    FROM misses m JOIN findings f USING (dataset_id)
),
cells AS (
    SELECT dataset_id, row_no, column_name, value FROM (
        SELECT dataset_id, row_no, 'series_code' AS column_name, series_code AS value FROM op
        UNION ALL SELECT dataset_id, row_no, 'obs_date', obs_date FROM op
        UNION ALL SELECT dataset_id, row_no, 'category', category FROM op
        UNION ALL SELECT dataset_id, row_no, 'sales', CAST(sales_x + 0.0 AS VARCHAR) FROM op
        UNION ALL SELECT dataset_id, row_no, 'price', CAST(price_x + 0.0 AS VARCHAR) FROM op
        UNION ALL SELECT dataset_id, row_no, 'list_price', CAST(list_price_x + 0.0 AS VARCHAR) FROM op
        UNION ALL SELECT dataset_id, row_no, 'quantity', CAST(quantity AS VARCHAR) FROM op
        UNION ALL SELECT dataset_id, row_no, 'discount', CAST(discount_x + 0.0 AS VARCHAR) FROM op
        UNION ALL SELECT dataset_id, row_no, 'promo', CAST(promo AS VARCHAR) FROM op
        UNION ALL SELECT dataset_id, row_no, 'note', note FROM op
    ) WHERE value IS NOT NULL
),
det AS (SELECT dataset_id, column_name, count(DISTINCT value) AS u, arg_min(value, row_no) AS example FROM cells GROUP BY ALL)
SELECT hd.dataset_id, hd.column_name,
    CASE WHEN list_contains(hd.date_columns, hd.column_name) THEN 'date'
         WHEN hd.column_name IN ('sales', 'price', 'list_price', 'quantity', 'discount', 'promo') THEN 'numeric'
         WHEN coalesce(det.u, 0) < 20 OR coalesce(det.u, 0) / nullif(hd.total_rows - hd.missing_count, 0) < 0.5 THEN 'categorical'
         ELSE 'text' END AS role,
    hd.missing_count::BIGINT AS missing_count, hd.missing_pct, coalesce(det.u, 0)::BIGINT AS unique_count, det.example,
    CASE WHEN hd.missing_pct > 20 THEN 'danger' WHEN hd.missing_pct > 0 THEN 'warning' ELSE 'ok' END AS severity
FROM hd LEFT JOIN det USING (dataset_id, column_name)
