-- Dated sales points of series with at least ten points.
SELECT dataset_id, series_code, pos::BIGINT AS pos, t, y, n::BIGINT AS n FROM pts WHERE n >= 10
