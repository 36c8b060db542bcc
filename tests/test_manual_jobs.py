"""Jobs on one chosen dataset read and write only that dataset."""

import pytest
from pyspark.sql import functions as F

from profcast import session
from profcast.plans import eda, prep


def test_only_the_chosen_dataset_is_written(spark, tables_small):
    obs = spark.read.parquet(tables_small + "/observations.parquet")
    chosen = obs.groupBy("dataset_id").agg(F.count_distinct("obs_id").alias("n")).where("n > 30").orderBy("n").first()
    before = len(session._WRITTEN)
    result = prep.manual_preprocess(spark, tables_small, dataset_id=chosen.dataset_id)
    assert result.count() > 0
    written = spark.read.parquet(session._WRITTEN[before])
    assert written.count() == chosen.n
    assert {r.dataset_id for r in written.select("dataset_id").distinct().collect()} == {chosen.dataset_id}
    assert eda.manual_eda(spark, tables_small, dataset_id=chosen.dataset_id).count() > 0


def test_rows_of_one_dataset_are_not_gathered_for_their_parameters(spark, tables_small, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        prep.manual_preprocess(spark, tables_small).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Only parameters are joined with each other by a shuffle, and none with the rows.
    top = capsys.readouterr().out.split("Join")[0:4]
    assert all("SortMerge" not in part for part in top) and len(top) == 4
