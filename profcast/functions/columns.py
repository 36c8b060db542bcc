"""Column vocabulary and cleaning expressions shared by every job.

Everything here returns a ``pyspark.sql.Column``: the expressions are
evaluated JVM-side inside whole-stage codegen, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten data columns of an observations row, in file order.
DATA_COLUMNS = [
    "series_code",
    "obs_date",
    "category",
    "sales",
    "price",
    "list_price",
    "quantity",
    "discount",
    "promo",
    "note",
]

# Columns that take part in numeric statistics (the boolean promo does not).
NUMERIC_COLUMNS = ["sales", "price", "list_price", "quantity", "discount"]

# Columns that validation counts as numeric (booleans included).
VALIDATION_NUMERIC = ["sales", "price", "list_price", "quantity", "discount", "promo"]

# Text columns of an observations row.
TEXT_COLUMNS = ["series_code", "obs_date", "category", "note"]

DOUBLE_COLUMNS = ["sales", "price", "list_price", "discount"]
LONG_COLUMNS = ["quantity"]
BOOLEAN_COLUMNS = ["promo"]

COLUMN_TYPES = {
    "series_code": "string",
    "obs_date": "string",
    "category": "string",
    "sales": "double",
    "price": "double",
    "list_price": "double",
    "quantity": "bigint",
    "discount": "double",
    "promo": "boolean",
    "note": "string",
}


def finite(c: Column | str) -> Column:
    """The double value when it is finite, else NULL (NaN and ±Infinity become NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def is_missing(name: str) -> Column:
    """True when the data column holds no usable value.

    Doubles: NULL, NaN or ±Infinity.  Everything else: NULL only (a blank text is a value).
    """
    if COLUMN_TYPES[name] == "double":
        return finite(name).isNull()
    return F.col(name).isNull()


def cleaned(name: str) -> Column:
    """The column with missing doubles turned into NULL; other types unchanged."""
    if COLUMN_TYPES[name] == "double":
        return finite(name).alias(name)
    return F.col(name).alias(name)


def clip(x: Column, lower: Column, upper: Column) -> Column:
    """``x`` limited to ``[lower, upper]``; NULL stays NULL.

    Spark's ``greatest``/``least`` skip NULL arguments, so a plain
    ``least(greatest(x, lower), upper)`` would turn a missing value into the lower bound.
    """
    return F.when(x.isNotNull(), F.least(F.greatest(x, lower), upper))
