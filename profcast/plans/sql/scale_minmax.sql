-- Numeric columns scaled to [0, 1] per dataset.
SELECT obs_id, dataset_id,
       CASE WHEN min(sales_x) OVER w < max(sales_x) OVER w THEN (sales_x - min(sales_x) OVER w) / (max(sales_x) OVER w - min(sales_x) OVER w) ELSE sales_x END AS sales,
       CASE WHEN min(price_x) OVER w < max(price_x) OVER w THEN (price_x - min(price_x) OVER w) / (max(price_x) OVER w - min(price_x) OVER w) ELSE price_x END AS price,
       CASE WHEN min(list_price_x) OVER w < max(list_price_x) OVER w THEN (list_price_x - min(list_price_x) OVER w) / (max(list_price_x) OVER w - min(list_price_x) OVER w) ELSE list_price_x END AS list_price,
       CASE WHEN min(quantity_x) OVER w < max(quantity_x) OVER w THEN (quantity_x - min(quantity_x) OVER w) / (max(quantity_x) OVER w - min(quantity_x) OVER w) ELSE quantity_x END AS quantity,
       CASE WHEN min(discount_x) OVER w < max(discount_x) OVER w THEN (discount_x - min(discount_x) OVER w) / (max(discount_x) OVER w - min(discount_x) OVER w) ELSE discount_x END AS discount
FROM op WINDOW w AS (PARTITION BY dataset_id)
