"""Parsing of free-form date text into UTC timestamps.

Uploaded files write dates in several layouts.  A value parses when, after trimming,
it is one of:

* an ISO date ``yyyy-MM-dd`` or ISO date-time (``T`` or space separator, optional
  fraction, optional ``Z``/``+hh:mm``/``+hhmm`` offset, converted to UTC);
* ``MM/dd/yyyy`` (month first);
* ``yyyy/MM/dd``;
* ``dd MMM yyyy`` with an English month abbreviation in any case;

and names a real calendar date.  Anything else (``n/a``, ``13:30``, ``12``,
``2023-02-30``) is NULL.  Each layout is guarded by a regular expression so that
Spark's lenient casts never turn a bare number or a clock time into a date.

The library computes in UTC; callers run with ``spark.sql.session.timeZone=UTC``
(see :func:`profcast.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions of the accepted layouts (applied to the trimmed text).
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s?(Z|[+-]\d{2}:?\d{2})?)?$"
MONTH_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
YEAR_FIRST_SLASH_PATTERN = r"^\d{4}/\d{1,2}/\d{1,2}$"
DAY_MONTH_NAME_PATTERN = r"^\d{1,2} [A-Za-z]{3} \d{4}$"


def parse_date_text(c: Column | str) -> Column:
    """Timestamp (UTC) of a date text, or NULL when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.trim(c)
    return (
        F.when(s.rlike(ISO_PATTERN), s.try_cast("timestamp"))
        .when(s.rlike(MONTH_FIRST_PATTERN), F.try_to_timestamp(s, F.lit("M/d/yyyy")))
        .when(s.rlike(YEAR_FIRST_SLASH_PATTERN), F.try_to_timestamp(s, F.lit("yyyy/M/d")))
        .when(s.rlike(DAY_MONTH_NAME_PATTERN), F.try_to_timestamp(s, F.lit("d MMM yyyy")))
    )


def parsed_obs_date() -> Column:
    """Parsed ``obs_date`` of an observations row."""
    return parse_date_text(F.col("obs_date"))
