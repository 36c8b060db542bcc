-- Numeric columns scaled by median and IQR where the IQR is positive.
, sc AS (
    SELECT nl.obs_id, nl.column_name, CASE WHEN q.q3 - q.q1 > 0 THEN (nl.x - q.med) / (q.q3 - q.q1) ELSE nl.x END AS v
    FROM nl JOIN q USING (dataset_id, column_name)
)
SELECT op.obs_id, op.dataset_id,
    (SELECT v FROM sc WHERE sc.obs_id = op.obs_id AND column_name = 'sales') AS sales,
    (SELECT v FROM sc WHERE sc.obs_id = op.obs_id AND column_name = 'price') AS price,
    (SELECT v FROM sc WHERE sc.obs_id = op.obs_id AND column_name = 'list_price') AS list_price,
    (SELECT v FROM sc WHERE sc.obs_id = op.obs_id AND column_name = 'quantity') AS quantity,
    (SELECT v FROM sc WHERE sc.obs_id = op.obs_id AND column_name = 'discount') AS discount
FROM op
