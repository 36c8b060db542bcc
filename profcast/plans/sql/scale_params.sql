-- Mean and sample deviation the automatic scaling uses, for scaled columns.
SELECT dataset_id, column_name, round(mean, 4) + 0.0 AS mean, round(sd, 4) + 0.0 AS std FROM sc WHERE n >= 2 AND sd > 0
