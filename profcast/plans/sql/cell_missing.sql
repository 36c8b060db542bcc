, cellmiss AS (
    SELECT dataset_id, row_no, column_name, miss FROM (
        SELECT dataset_id, row_no, 'series_code' AS column_name, series_code IS NULL AS miss FROM op
        UNION ALL SELECT dataset_id, row_no, 'obs_date', obs_date IS NULL FROM op
        UNION ALL SELECT dataset_id, row_no, 'category', category IS NULL FROM op
        UNION ALL SELECT dataset_id, row_no, 'sales', sales_x IS NULL FROM op
        UNION ALL SELECT dataset_id, row_no, 'price', price_x IS NULL FROM op
        UNION ALL SELECT dataset_id, row_no, 'list_price', list_price_x IS NULL FROM op
        UNION ALL SELECT dataset_id, row_no, 'quantity', quantity IS NULL FROM op
        UNION ALL SELECT dataset_id, row_no, 'discount', discount_x IS NULL FROM op
        UNION ALL SELECT dataset_id, row_no, 'promo', promo IS NULL FROM op
        UNION ALL SELECT dataset_id, row_no, 'note', note IS NULL FROM op
    )
)
