"""Jobs over the stored tables: every public function of these modules takes a Spark
session and the folder holding the tables and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
