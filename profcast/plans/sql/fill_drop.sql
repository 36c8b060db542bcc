-- Rows with a value in every data column.
SELECT obs_id, dataset_id, row_no FROM op
WHERE series_code IS NOT NULL AND obs_date IS NOT NULL AND category IS NOT NULL AND sales_x IS NOT NULL
  AND price_x IS NOT NULL AND list_price_x IS NOT NULL AND quantity IS NOT NULL AND discount_x IS NOT NULL
  AND promo IS NOT NULL AND note IS NOT NULL
