"""Time normalisation: numbers pass through; text and timestamps become epoch seconds.

Text times are rewritten into one canonical ISO form with an explicit offset
(zoneless values are UTC), so parsing never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted shapes of a text time, after trimming surrounding white space:
# ISO date and time with 'T' or a space, optional fraction, optional Z or +hh:mm / -hh:mm,
# and month-first US dates MM/DD/YYYY HH:MM:SS.
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
US_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"
CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _canonical(text: Column) -> Column:
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    iso_offset = F.regexp_extract(s, ISO_PATTERN, 4)
    iso = F.concat(F.regexp_extract(s, ISO_PATTERN, 1), F.lit("T"),
                   F.regexp_extract(s, ISO_PATTERN, 2), F.regexp_extract(s, ISO_PATTERN, 3),
                   F.when(iso_offset == "", F.lit("Z")).otherwise(iso_offset))
    us = F.concat(F.regexp_extract(s, US_PATTERN, 3), F.lit("-"), F.regexp_extract(s, US_PATTERN, 1),
                  F.lit("-"), F.regexp_extract(s, US_PATTERN, 2), F.lit("T"),
                  F.regexp_extract(s, US_PATTERN, 4), F.lit("Z"))
    return (F.when(s.rlike(ISO_PATTERN), iso)
             .when(s.rlike(US_PATTERN), us))


def text_to_timestamp(text) -> Column:
    """Parse a text time to a TIMESTAMP instant; NULL when empty, 'N/A' or impossible."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(_canonical(text), F.lit(CANONICAL_FORMAT))


def timestamp_seconds_abs(ts) -> Column:
    """Absolute epoch seconds, with fractions, of a TIMESTAMP (pre-1970 times mirror)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.abs(F.unix_micros(ts) / F.lit(1e6))


def text_to_seconds(text) -> Column:
    """Text time to absolute epoch seconds (DOUBLE)."""
    return timestamp_seconds_abs(text_to_timestamp(text))


def normalise_time(df_schema: T.StructType, column: str = "t") -> Column:
    """The normalised time column, dispatched on its declared type.

    Numbers are returned untouched (they are epoch seconds); text is parsed;
    TIMESTAMP and TIMESTAMP_NTZ become absolute epoch seconds.
    """
    dtype = df_schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        return text_to_seconds(c)
    if isinstance(dtype, T.TimestampNTZType):
        # Wall-clock time taken as UTC, independent of the session zone.
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.abs(F.timestamp_diff("MICROSECOND", epoch, c) / F.lit(1e6))
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return timestamp_seconds_abs(c.cast("timestamp"))
    return c


def utc_date_of_seconds(t) -> Column:
    """UTC calendar date of epoch seconds, computed without the session zone."""
    t = F.col(t) if isinstance(t, str) else t
    return F.date_from_unix_date(F.floor(t / F.lit(86400)).cast("int"))
