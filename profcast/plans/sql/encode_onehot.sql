-- Long one-hot indicators of category values (first in code-point order dropped).
, v AS (
    SELECT dataset_id, value FROM (
        SELECT dataset_id, value, row_number() OVER (PARTITION BY dataset_id ORDER BY value) AS k
        FROM (SELECT DISTINCT dataset_id, category AS value FROM op WHERE category IS NOT NULL)
    ) WHERE k > 1
)
SELECT obs_id, op.dataset_id, 'category_' || v.value AS column_name, coalesce(op.category = v.value, false) AS flag
FROM op JOIN v USING (dataset_id)
