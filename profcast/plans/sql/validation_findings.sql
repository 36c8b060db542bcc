, vf AS (
    SELECT dataset_id, count(*) AS total_rows,
        count_if(series_code IS NULL) AS m_series_code, count_if(obs_date IS NULL) AS m_obs_date,
        count_if(category IS NULL) AS m_category, count_if(sales_x IS NULL) AS m_sales,
        count_if(price_x IS NULL) AS m_price, count_if(list_price_x IS NULL) AS m_list_price,
        count_if(quantity IS NULL) AS m_quantity, count_if(discount_x IS NULL) AS m_discount,
        count_if(promo IS NULL) AS m_promo, count_if(note IS NULL) AS m_note,
        bool_and(series_code IS NOT DISTINCT FROM obs_date) AS e_sc_od, bool_and(series_code IS NOT DISTINCT FROM category) AS e_sc_ca,
        bool_and(series_code IS NOT DISTINCT FROM note) AS e_sc_no, bool_and(obs_date IS NOT DISTINCT FROM category) AS e_od_ca,
        bool_and(obs_date IS NOT DISTINCT FROM note) AS e_od_no, bool_and(category IS NOT DISTINCT FROM note) AS e_ca_no,
        bool_and(nullif(sales, 'NaN'::DOUBLE) IS NOT DISTINCT FROM nullif(price, 'NaN'::DOUBLE)) AS e_sa_pr,
        bool_and(nullif(sales, 'NaN'::DOUBLE) IS NOT DISTINCT FROM nullif(list_price, 'NaN'::DOUBLE)) AS e_sa_lp,
        bool_and(nullif(sales, 'NaN'::DOUBLE) IS NOT DISTINCT FROM nullif(discount, 'NaN'::DOUBLE)) AS e_sa_di,
        bool_and(nullif(price, 'NaN'::DOUBLE) IS NOT DISTINCT FROM nullif(list_price, 'NaN'::DOUBLE)) AS e_pr_lp,
        bool_and(nullif(price, 'NaN'::DOUBLE) IS NOT DISTINCT FROM nullif(discount, 'NaN'::DOUBLE)) AS e_pr_di,
        bool_and(nullif(list_price, 'NaN'::DOUBLE) IS NOT DISTINCT FROM nullif(discount, 'NaN'::DOUBLE)) AS e_lp_di
    FROM op GROUP BY dataset_id
),
dup AS (
    SELECT dataset_id, sum(c - 1) AS duplicate_rows FROM (
        SELECT dataset_id, count(*) AS c FROM op
        GROUP BY dataset_id, series_code, obs_date, category, sales, price, list_price, quantity, discount, promo, note
    ) GROUP BY dataset_id
),
txt AS (
    SELECT dataset_id, column_name, value, row_number() OVER (PARTITION BY dataset_id, column_name ORDER BY row_no, obs_id) AS k
    FROM (
        SELECT dataset_id, row_no, obs_id, 'series_code' AS column_name, series_code AS value FROM op
        UNION ALL SELECT dataset_id, row_no, obs_id, 'obs_date', obs_date FROM op
        UNION ALL SELECT dataset_id, row_no, obs_id, 'category', category FROM op
        UNION ALL SELECT dataset_id, row_no, obs_id, 'note', note FROM op
    ) WHERE value IS NOT NULL
),
dates AS (
    SELECT dataset_id, list(column_name ORDER BY CASE column_name WHEN 'series_code' THEN 1 WHEN 'obs_date' THEN 2 WHEN 'category' THEN 3 ELSE 4 END) AS date_columns
    FROM (
        SELECT t.dataset_id, t.column_name,
               avg(CASE
                   WHEN regexp_matches(trim(value), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s?(Z|[+-]\d{2}:?\d{2})?)?$') THEN (try_cast(trim(value) AS TIMESTAMPTZ) IS NOT NULL)::INT
                   WHEN regexp_matches(trim(value), '^\d{1,2}/\d{1,2}/\d{4}$') THEN (try_strptime(trim(value), '%m/%d/%Y') IS NOT NULL)::INT
                   WHEN regexp_matches(trim(value), '^\d{4}/\d{1,2}/\d{1,2}$') THEN (try_strptime(trim(value), '%Y/%m/%d') IS NOT NULL)::INT
                   WHEN regexp_matches(trim(value), '^\d{1,2} [A-Za-z]{3} \d{4}$') THEN (try_strptime(trim(value), '%d %b %Y') IS NOT NULL)::INT
                   ELSE 0 END) AS ratio
        FROM txt t WHERE k <= 100 GROUP BY ALL
    ) WHERE ratio >= 0.8 GROUP BY dataset_id
),
twins AS (
    -- Twin sets: each column that no earlier column equals leads the set of later equal columns.
    SELECT dataset_id, list_filter([
        CASE WHEN e_sc_od OR e_sc_ca OR e_sc_no THEN list_filter(['series_code', CASE WHEN e_sc_od THEN 'obs_date' END, CASE WHEN e_sc_ca THEN 'category' END, CASE WHEN e_sc_no THEN 'note' END], lambda x: x IS NOT NULL) END,
        CASE WHEN NOT e_sc_od AND (e_od_ca OR e_od_no) THEN list_filter(['obs_date', CASE WHEN e_od_ca THEN 'category' END, CASE WHEN e_od_no THEN 'note' END], lambda x: x IS NOT NULL) END,
        CASE WHEN NOT e_sc_ca AND NOT e_od_ca AND e_ca_no THEN ['category', 'note'] END,
        CASE WHEN e_sa_pr OR e_sa_lp OR e_sa_di THEN list_filter(['sales', CASE WHEN e_sa_pr THEN 'price' END, CASE WHEN e_sa_lp THEN 'list_price' END, CASE WHEN e_sa_di THEN 'discount' END], lambda x: x IS NOT NULL) END,
        CASE WHEN NOT e_sa_pr AND (e_pr_lp OR e_pr_di) THEN list_filter(['price', CASE WHEN e_pr_lp THEN 'list_price' END, CASE WHEN e_pr_di THEN 'discount' END], lambda x: x IS NOT NULL) END,
        CASE WHEN NOT e_sa_lp AND NOT e_pr_lp AND e_lp_di THEN ['list_price', 'discount'] END
    ], lambda s: s IS NOT NULL) AS twin_sets
    FROM vf
),
names AS (SELECT unnest(['series_code', 'obs_date', 'category', 'sales', 'price', 'list_price', 'quantity', 'discount', 'promo', 'note']) AS c, generate_subscripts(['series_code', 'obs_date', 'category', 'sales', 'price', 'list_price', 'quantity', 'discount', 'promo', 'note'], 1) AS ix),
misses AS (
    SELECT dataset_id, c AS column_name, ix,
        CASE c WHEN 'series_code' THEN m_series_code WHEN 'obs_date' THEN m_obs_date WHEN 'category' THEN m_category
               WHEN 'sales' THEN m_sales WHEN 'price' THEN m_price WHEN 'list_price' THEN m_list_price
               WHEN 'quantity' THEN m_quantity WHEN 'discount' THEN m_discount WHEN 'promo' THEN m_promo ELSE m_note END AS m,
        total_rows
    FROM vf, names
),
findings AS (
    SELECT vf.dataset_id, vf.total_rows,
        coalesce((SELECT list(column_name ORDER BY ix) FROM misses m WHERE m.dataset_id = vf.dataset_id AND m.m > 0), []) AS missing_columns,
        dup.duplicate_rows,
        coalesce((SELECT list(column_name ORDER BY ix) FROM misses m WHERE m.dataset_id = vf.dataset_id AND m.m = m.total_rows), []) AS empty_columns,
        twins.twin_sets, coalesce(dates.date_columns, []) AS date_columns
    FROM vf JOIN dup USING (dataset_id) JOIN twins USING (dataset_id) LEFT JOIN dates USING (dataset_id)
)
