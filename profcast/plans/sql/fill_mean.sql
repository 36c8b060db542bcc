-- Numeric columns with missing values replaced by the dataset's column mean.
SELECT obs_id, dataset_id,
       coalesce(sales_x, avg(sales_x) OVER w) AS sales, coalesce(price_x, avg(price_x) OVER w) AS price,
       coalesce(list_price_x, avg(list_price_x) OVER w) AS list_price, coalesce(quantity_x, avg(quantity_x) OVER w) AS quantity,
       coalesce(discount_x, avg(discount_x) OVER w) AS discount
FROM op WINDOW w AS (PARTITION BY dataset_id)
