-- Date column chosen for forecasting per dataset.
, parsed AS (
    SELECT dataset_id, column_name, count(*) AS n,
        avg(CASE
            WHEN regexp_matches(trim(value), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s?(Z|[+-]\d{2}:?\d{2})?)?$') THEN (try_cast(trim(value) AS TIMESTAMPTZ) IS NOT NULL)::INT
            WHEN regexp_matches(trim(value), '^\d{1,2}/\d{1,2}/\d{4}$') THEN (try_strptime(trim(value), '%m/%d/%Y') IS NOT NULL)::INT
            WHEN regexp_matches(trim(value), '^\d{4}/\d{1,2}/\d{1,2}$') THEN (try_strptime(trim(value), '%Y/%m/%d') IS NOT NULL)::INT
            WHEN regexp_matches(trim(value), '^\d{1,2} [A-Za-z]{3} \d{4}$') THEN (try_strptime(trim(value), '%d %b %Y') IS NOT NULL)::INT
            ELSE 0 END) AS ratio
    FROM (
        SELECT dataset_id, 'series_code' AS column_name, series_code AS value FROM op
        UNION ALL SELECT dataset_id, 'obs_date', obs_date FROM op
        UNION ALL SELECT dataset_id, 'category', category FROM op
        UNION ALL SELECT dataset_id, 'note', note FROM op
    ) WHERE value IS NOT NULL GROUP BY ALL
),
pick AS (
    SELECT dataset_id, arg_min(column_name, list_position(['series_code', 'obs_date', 'category', 'note'], column_name)) AS date_column,
           arg_min(ratio, list_position(['series_code', 'obs_date', 'category', 'note'], column_name)) AS ratio
    FROM parsed WHERE ratio >= 0.7 GROUP BY dataset_id
)
SELECT d.dataset_id, pick.date_column, round(pick.ratio, 4) + 0.0 AS parse_ratio
FROM (SELECT DISTINCT dataset_id FROM op) d LEFT JOIN pick USING (dataset_id)
