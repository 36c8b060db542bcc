-- Inventory of forecastable series.
, ov AS (
    SELECT dataset_id, series_code, count(ts) FILTER (WHERE sales_x IS NOT NULL) AS points,
           min(ts) FILTER (WHERE sales_x IS NOT NULL) AS date_min, max(ts) FILTER (WHERE sales_x IS NOT NULL) AS date_max
    FROM op GROUP BY ALL
)
SELECT ov.dataset_id, ov.series_code, ov.points::BIGINT AS points, date_min, date_max, f.frequency, points >= 10 AS forecastable,
    CASE WHEN points >= 10 THEN points - CASE WHEN points - floor(points * 0.8) < 2 THEN floor(points * 0.8) - 2 ELSE floor(points * 0.8) END END::BIGINT AS test_points
FROM ov JOIN f2 f USING (dataset_id, series_code)
