-- Numeric column with the largest sample variance per dataset.
, v AS (
    SELECT dataset_id, var_samp(sales_x) AS sales, var_samp(price_x) AS price, var_samp(list_price_x) AS list_price,
           var_samp(quantity_x) AS quantity, var_samp(discount_x) AS discount
    FROM op GROUP BY dataset_id
),
l AS (
    SELECT dataset_id, column_name, variance,
           CASE column_name WHEN 'sales' THEN 1 WHEN 'price' THEN 2 WHEN 'list_price' THEN 3 WHEN 'quantity' THEN 4 ELSE 5 END AS ix
    FROM (UNPIVOT v ON sales, price, list_price, quantity, discount INTO NAME column_name VALUE variance)
)
SELECT d.dataset_id, first(column_name ORDER BY variance DESC, ix) AS target, max(variance) AS variance
FROM (SELECT DISTINCT dataset_id FROM op) d LEFT JOIN l USING (dataset_id) GROUP BY d.dataset_id
