"""Table profiling and forecasting on Spark.

Jobs over the stored tables live in :mod:`profcast.plans` (``(spark, tables_dir) ->
DataFrame``); the DataFrame operators they are built from live in
:mod:`profcast.operators`; column expressions in :mod:`profcast.functions`; reading and
writing in :mod:`profcast.sources`; Structured Streaming jobs in
:mod:`profcast.streaming`.
"""

__version__ = "0.1.0"
