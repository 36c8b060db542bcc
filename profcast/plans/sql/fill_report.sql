-- Missing cells before and after each fill method per dataset.
, fm AS (
    SELECT m.dataset_id, m.column_name, m.m, m.total_rows,
           (SELECT count(*) FROM cellmiss c WHERE c.dataset_id = m.dataset_id AND c.column_name = m.column_name AND c.miss
                AND NOT EXISTS (SELECT 1 FROM cellmiss d WHERE d.dataset_id = c.dataset_id AND d.column_name = c.column_name AND NOT d.miss AND d.row_no < c.row_no)) AS lead,
           (SELECT count(*) FROM cellmiss c WHERE c.dataset_id = m.dataset_id AND c.column_name = m.column_name AND c.miss
                AND NOT EXISTS (SELECT 1 FROM cellmiss d WHERE d.dataset_id = c.dataset_id AND d.column_name = c.column_name AND NOT d.miss AND d.row_no > c.row_no)) AS trail
    FROM misses m
),
t AS (
    SELECT dataset_id, sum(m) AS before,
           sum(CASE WHEN column_name IN ('sales', 'price', 'list_price', 'quantity', 'discount') THEN CASE WHEN m = total_rows THEN m ELSE 0 END ELSE m END) AS numeric_after,
           sum(CASE WHEN m = total_rows THEN m ELSE 0 END) AS mode_after, sum(lead) AS ffill_after, sum(trail) AS bfill_after
    FROM fm GROUP BY dataset_id
)
SELECT dataset_id, method, before::BIGINT AS before, after::BIGINT AS after, (before - after)::BIGINT AS removed FROM (
    SELECT dataset_id, 'drop' AS method, before, 0 AS after FROM t
    UNION ALL SELECT dataset_id, 'mean', before, numeric_after FROM t
    UNION ALL SELECT dataset_id, 'median', before, numeric_after FROM t
    UNION ALL SELECT dataset_id, 'mode', before, mode_after FROM t
    UNION ALL SELECT dataset_id, 'ffill', before, ffill_after FROM t
    UNION ALL SELECT dataset_id, 'bfill', before, bfill_after FROM t
)
