-- Parsed timestamp of each observation where its dataset holds dates.
SELECT obs_id, op.dataset_id, CASE WHEN dl.date_like THEN ts END AS obs_ts FROM op LEFT JOIN dl USING (dataset_id)
