-- Missing values carried forward in file order within each dataset.
SELECT obs_id, dataset_id,
    last_value(series_code IGNORE NULLS) OVER w AS series_code, last_value(obs_date IGNORE NULLS) OVER w AS obs_date,
    last_value(category IGNORE NULLS) OVER w AS category, last_value(sales_x IGNORE NULLS) OVER w AS sales,
    last_value(price_x IGNORE NULLS) OVER w AS price, last_value(list_price_x IGNORE NULLS) OVER w AS list_price,
    last_value(quantity IGNORE NULLS) OVER w AS quantity, last_value(discount_x IGNORE NULLS) OVER w AS discount,
    last_value(promo IGNORE NULLS) OVER w AS promo, last_value(note IGNORE NULLS) OVER w AS note
FROM op WINDOW w AS (PARTITION BY dataset_id ORDER BY row_no, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
