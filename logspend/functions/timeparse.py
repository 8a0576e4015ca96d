"""ISO-8601 text to UTC timestamps, with the strictness the jobs need.

A text is a time only if it is an ISO date, optionally followed by a time and
a zone (``Z``, ``z`` or an offset). No zone means UTC (the session zone).
Anything else, including a bare year, gives null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logspend.functions.grammar import ISO_TIME


def iso_timestamp(text: Column) -> Column:
    """Parse ISO text as a UTC timestamp; null when it is not a valid ISO time.

    The grammar check admits a comma only before the fraction and a ``z``
    only as the zone, so translating them is safe; Spark's own cast then
    validates the values (no 30 February) and applies the offset.
    """
    return F.when(text.rlike(ISO_TIME), F.translate(text, "z,", "Z.").try_cast("timestamp"))


def hour_of(ts: Column) -> Column:
    return F.date_trunc("hour", ts)
