"""Session settings the library relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Run date arithmetic and rendering in UTC, as every stored timestamp is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_FOLDERS: dict[str, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming state.

    A cluster names it in ``spark.checkpoint.dir``; it is used as is.  Only a local-mode
    session without one gets a private temporary folder (its executors share the
    machine's disk), created once per session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = spark.conf.get("spark.app.id", "local")
    if key not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[key] = tempfile.mkdtemp(prefix="profcast-checkpoint-")
    return _LOCAL_FOLDERS[key]


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once as a Parquet table in the shared checkpoint folder and returns
    a DataFrame reading it.

    Used where several branches of a plan read the same intermediate result: they scan
    the written table (with column pruning and filter pushdown) instead of recomputing
    it, and all of them see exactly the same rows and partition values, also when an
    executor is lost.  The lineage is cut at the write.
    """
    spark = df.sparkSession
    folder = os.path.join(ensure_checkpoint_dir(spark), "profcast-table-" + uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(folder)
    _WRITTEN.append(folder)
    return spark.read.parquet(folder)


# Intermediate tables written by this process, in order.
_WRITTEN: list[str] = []


def intermediates() -> int:
    """How many intermediate tables this process has written and not deleted."""
    return len(_WRITTEN)


def drop_intermediates(spark: SparkSession, first: int = 0, keep: int = 0) -> int:
    """Deletes the intermediate tables this process wrote with :func:`materialize` and
    returns how many.  Call it once the results that read them have been written or
    collected; nothing else is touched.  With ``first``, an earlier count of
    :func:`intermediates`, only later tables go; the last ``keep`` ones stay."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    gone = _WRITTEN[first : len(_WRITTEN) - keep]
    del _WRITTEN[first : len(_WRITTEN) - keep]
    paths = [jvm.org.apache.hadoop.fs.Path(name) for name in gone]
    return sum(path.getFileSystem(conf).delete(path, True) for path in paths)
