, med AS (SELECT dataset_id, column_name, quantile_cont(x, 0.5) AS median FROM nl GROUP BY ALL),
rows_ AS (SELECT dataset_id, count(*) AS rows FROM op GROUP BY ALL),
filled AS (
    SELECT op.obs_id, op.dataset_id, c.column_name,
        coalesce(CASE c.column_name WHEN 'sales' THEN sales_x WHEN 'price' THEN price_x WHEN 'list_price' THEN list_price_x
                 WHEN 'quantity' THEN quantity_x ELSE discount_x END, med.median) AS x
    FROM op, (SELECT unnest(['sales', 'price', 'list_price', 'quantity', 'discount']) AS column_name) c
    LEFT JOIN med ON med.dataset_id = op.dataset_id AND med.column_name = c.column_name
),
fen AS (
    SELECT dataset_id, column_name, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM filled WHERE x IS NOT NULL GROUP BY ALL
),
clipped AS (
    SELECT f.obs_id, f.dataset_id, f.column_name,
        CASE WHEN fen.n >= 4 THEN least(greatest(f.x, fen.q1 - 1.5 * (fen.q3 - fen.q1)), fen.q3 + 1.5 * (fen.q3 - fen.q1)) ELSE f.x END AS x
    FROM filled f LEFT JOIN fen USING (dataset_id, column_name)
),
sc AS (
    SELECT dataset_id, column_name, avg(x) AS mean, stddev_samp(x) AS sd, count(x) AS n
    FROM clipped WHERE x IS NOT NULL GROUP BY ALL
)
