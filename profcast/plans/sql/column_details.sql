-- Distinct count and first value (as text) of every data column per dataset.
, cells AS (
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
    )
),
spine AS (SELECT DISTINCT dataset_id, c AS column_name FROM op, (SELECT unnest(['series_code', 'obs_date', 'category', 'sales', 'price', 'list_price', 'quantity', 'discount', 'promo', 'note']) AS c)),
det AS (
    SELECT dataset_id, column_name, count(DISTINCT value) AS unique_count, arg_min(value, row_no) AS example
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT spine.dataset_id, spine.column_name, coalesce(det.unique_count, 0)::BIGINT AS unique_count, det.example
FROM spine LEFT JOIN det USING (dataset_id, column_name)
