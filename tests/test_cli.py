"""The command line lists every job and runs one into an output folder."""

from __future__ import annotations

import os
import shutil
import tempfile

from profcast.__main__ import main


def test_run_writes_partitioned_result(spark, tables_small):
    out = tempfile.mkdtemp(prefix="profcast-cli-")
    try:
        target = os.path.join(out, "stats")
        assert main(["run", "profile_stats", "--tables", tables_small, "--out", target]) == 0
        back = spark.read.parquet(target)
        assert back.count() > 0 and any(p.startswith("dataset_id=") for p in os.listdir(target))
    finally:
        shutil.rmtree(out)
