-- Column profile of every dataset over its first deliveries.
, l AS (
    SELECT dataset_id, count(*) AS rows, max(ingested_at) AS last_ingested_at,
           list_value(
               {'c': 'sales', 'n': count(sales_x), 'lo': min(sales_x), 'hi': max(sales_x), 'm': avg(sales_x)},
               {'c': 'price', 'n': count(price_x), 'lo': min(price_x), 'hi': max(price_x), 'm': avg(price_x)},
               {'c': 'list_price', 'n': count(list_price_x), 'lo': min(list_price_x), 'hi': max(list_price_x), 'm': avg(list_price_x)},
               {'c': 'quantity', 'n': count(quantity_x), 'lo': min(quantity_x), 'hi': max(quantity_x), 'm': avg(quantity_x)},
               {'c': 'discount', 'n': count(discount_x), 'lo': min(discount_x), 'hi': max(discount_x), 'm': avg(discount_x)}
           ) AS cols
    FROM op GROUP BY dataset_id
),
u AS (SELECT dataset_id, rows, last_ingested_at, unnest(cols) AS s FROM l)
SELECT dataset_id, s.c AS column_name, s.n::BIGINT AS present, (rows - s.n)::BIGINT AS missing,
       s.lo AS min_value, s.hi AS max_value, s.m AS mean_value, last_ingested_at
FROM u
