-- Calendar features of each observation's parsed date.
SELECT obs_id, dataset_id, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
       (isodow(ts) - 1)::INTEGER AS dayofweek, quarter(ts)::INTEGER AS quarter, dayofyear(ts)::INTEGER AS dayofyear,
       weekofyear(ts)::INTEGER AS weekofyear, isodow(ts) >= 6 AS is_weekend
FROM op
