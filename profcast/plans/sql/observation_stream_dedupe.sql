-- First deliveries per series and UTC arrival day, with sales total and late rows.
SELECT dataset_id, series_code, CAST(ingested_at AS DATE) AS arrival_day, count(*)::BIGINT AS rows,
       sum(sales_x) AS sales_total,
       count(*) FILTER (WHERE ts IS NOT NULL AND (ingested_at AT TIME ZONE 'UTC') > ts + INTERVAL 7 DAY)::BIGINT AS late_rows
FROM op GROUP BY ALL
