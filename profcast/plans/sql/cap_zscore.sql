-- Numeric columns clipped to mean ± 3 sample deviations where some |z| > 3.
, zp AS (
    SELECT dataset_id, column_name, any_value(mean) AS mean, any_value(sds) AS sds,
           count(*) FILTER (WHERE sdp > 0 AND abs(x - mean) / sdp > 3) AS detected
    FROM q JOIN nl USING (dataset_id, column_name) GROUP BY ALL
),
clip AS (
    SELECT nl.obs_id, nl.column_name,
           CASE WHEN zp.detected > 0 THEN least(greatest(nl.x, zp.mean - 3 * zp.sds), zp.mean + 3 * zp.sds) ELSE nl.x END AS v
    FROM nl JOIN zp USING (dataset_id, column_name)
)
SELECT op.obs_id, op.dataset_id,
    (SELECT v FROM clip WHERE clip.obs_id = op.obs_id AND column_name = 'sales') AS sales,
    (SELECT v FROM clip WHERE clip.obs_id = op.obs_id AND column_name = 'price') AS price,
    (SELECT v FROM clip WHERE clip.obs_id = op.obs_id AND column_name = 'list_price') AS list_price,
    (SELECT v FROM clip WHERE clip.obs_id = op.obs_id AND column_name = 'quantity') AS quantity,
    (SELECT v FROM clip WHERE clip.obs_id = op.obs_id AND column_name = 'discount') AS discount
FROM op
