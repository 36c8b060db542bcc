-- Chronological 80/20 split of every series.
, c AS (SELECT *, floor(n * (1 - 0.2))::BIGINT AS cut0 FROM pts WHERE n >= 10)
SELECT dataset_id, series_code, pos::BIGINT AS pos,
       CASE WHEN pos <= (CASE WHEN n - cut0 < 2 THEN cut0 - 2 ELSE cut0 END) THEN 'train' ELSE 'test' END AS split
FROM c
