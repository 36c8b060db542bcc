-- Missing values taken from the next present value in file order within each dataset.
SELECT obs_id, dataset_id,
    first_value(series_code IGNORE NULLS) OVER w AS series_code, first_value(obs_date IGNORE NULLS) OVER w AS obs_date,
    first_value(category IGNORE NULLS) OVER w AS category, first_value(sales_x IGNORE NULLS) OVER w AS sales,
    first_value(price_x IGNORE NULLS) OVER w AS price, first_value(list_price_x IGNORE NULLS) OVER w AS list_price,
    first_value(quantity IGNORE NULLS) OVER w AS quantity, first_value(discount_x IGNORE NULLS) OVER w AS discount,
    first_value(promo IGNORE NULLS) OVER w AS promo, first_value(note IGNORE NULLS) OVER w AS note
FROM op WINDOW w AS (PARTITION BY dataset_id ORDER BY row_no, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
