-- Missing values of every data column replaced by the dataset's mode (smallest on ties).
SELECT obs_id, dataset_id,
    coalesce(series_code, (SELECT first(v ORDER BY c DESC, v) FROM (SELECT series_code AS v, count(*) c FROM op i WHERE i.dataset_id = o.dataset_id AND v IS NOT NULL GROUP BY 1))) AS series_code,
    coalesce(obs_date, (SELECT first(v ORDER BY c DESC, v) FROM (SELECT obs_date AS v, count(*) c FROM op i WHERE i.dataset_id = o.dataset_id AND v IS NOT NULL GROUP BY 1))) AS obs_date,
    coalesce(category, (SELECT first(v ORDER BY c DESC, v) FROM (SELECT category AS v, count(*) c FROM op i WHERE i.dataset_id = o.dataset_id AND v IS NOT NULL GROUP BY 1))) AS category,
    coalesce(sales_x, (SELECT first(v ORDER BY c DESC, v) FROM (SELECT sales_x AS v, count(*) c FROM op i WHERE i.dataset_id = o.dataset_id AND v IS NOT NULL GROUP BY 1))) AS sales,
    coalesce(price_x, (SELECT first(v ORDER BY c DESC, v) FROM (SELECT price_x AS v, count(*) c FROM op i WHERE i.dataset_id = o.dataset_id AND v IS NOT NULL GROUP BY 1))) AS price,
    coalesce(list_price_x, (SELECT first(v ORDER BY c DESC, v) FROM (SELECT list_price_x AS v, count(*) c FROM op i WHERE i.dataset_id = o.dataset_id AND v IS NOT NULL GROUP BY 1))) AS list_price,
    coalesce(quantity, (SELECT first(v ORDER BY c DESC, v) FROM (SELECT quantity AS v, count(*) c FROM op i WHERE i.dataset_id = o.dataset_id AND v IS NOT NULL GROUP BY 1))) AS quantity,
    coalesce(discount_x, (SELECT first(v ORDER BY c DESC, v) FROM (SELECT discount_x AS v, count(*) c FROM op i WHERE i.dataset_id = o.dataset_id AND v IS NOT NULL GROUP BY 1))) AS discount,
    coalesce(promo, (SELECT first(v ORDER BY c DESC, v) FROM (SELECT promo AS v, count(*) c FROM op i WHERE i.dataset_id = o.dataset_id AND v IS NOT NULL GROUP BY 1))) AS promo,
    coalesce(note, (SELECT first(v ORDER BY c DESC, v) FROM (SELECT note AS v, count(*) c FROM op i WHERE i.dataset_id = o.dataset_id AND v IS NOT NULL GROUP BY 1))) AS note
FROM op o
