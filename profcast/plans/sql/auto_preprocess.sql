-- Median fill, IQR clip, category codes, standard scaling and calendar parts.
, scaled AS (
    SELECT c.obs_id, c.column_name, CASE WHEN sc.n >= 2 AND sc.sd > 0 THEN (c.x - sc.mean) / sc.sd ELSE c.x END AS v
    FROM clipped c LEFT JOIN sc USING (dataset_id, column_name)
),
codes AS (
    SELECT dataset_id, cat, (row_number() OVER (PARTITION BY dataset_id ORDER BY first_row, cat) - 1)::INTEGER AS code
    FROM (SELECT dataset_id, coalesce(category, 'nan') AS cat, min(row_no) AS first_row FROM op GROUP BY ALL)
),
pv AS (
    SELECT obs_id,
        max(v) FILTER (WHERE column_name = 'sales') AS sales, max(v) FILTER (WHERE column_name = 'price') AS price,
        max(v) FILTER (WHERE column_name = 'list_price') AS list_price, max(v) FILTER (WHERE column_name = 'quantity') AS quantity,
        max(v) FILTER (WHERE column_name = 'discount') AS discount
    FROM scaled GROUP BY obs_id
)
SELECT op.obs_id, op.dataset_id, pv.sales, pv.price, pv.list_price, pv.quantity, pv.discount, codes.code AS category_code,
    year(ts)::INTEGER AS obs_year, month(ts)::INTEGER AS obs_month, day(ts)::INTEGER AS obs_day,
    weekofyear(ts)::INTEGER AS obs_week, quarter(ts)::INTEGER AS obs_quarter, (isodow(ts) - 1)::INTEGER AS obs_weekday
FROM op JOIN pv USING (obs_id) LEFT JOIN codes ON codes.dataset_id = op.dataset_id AND codes.cat = coalesce(op.category, 'nan')
