, nl AS (
    SELECT dataset_id, obs_id, column_name, x FROM (
        SELECT dataset_id, obs_id, 'sales' AS column_name, sales_x AS x FROM op
        UNION ALL SELECT dataset_id, obs_id, 'price', price_x FROM op
        UNION ALL SELECT dataset_id, obs_id, 'list_price', list_price_x FROM op
        UNION ALL SELECT dataset_id, obs_id, 'quantity', quantity_x FROM op
        UNION ALL SELECT dataset_id, obs_id, 'discount', discount_x FROM op
    ) WHERE x IS NOT NULL
),
q AS (
    SELECT dataset_id, column_name, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
           quantile_cont(x, 0.75) AS q3, avg(x) AS mean, stddev_pop(x) AS sdp, stddev_samp(x) AS sds,
           min(x) AS mn, max(x) AS mx
    FROM nl GROUP BY ALL
)
