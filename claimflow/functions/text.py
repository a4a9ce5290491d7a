"""Text, number, boolean and time rules written as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (Spark's ``trim`` keeps tabs/newlines)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; other values unchanged."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def clean_text(c: Column | str) -> Column:
    """Lenient text: stripped, empty gives NULL."""
    return empty_to_null(strip(c))


def is_blank(c: Column | str) -> Column:
    """NULL or only white space."""
    c = col_of(c)
    return c.isNull() | (strip(c) == F.lit(""))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text read as a UTC instant; fractions and offsets honoured, bad text NULL.

    Naive text is taken as UTC (the session zone is pinned to UTC).
    """
    c = col_of(c)
    return F.when(F.length(c) >= 10, F.try_to_timestamp(c))


def iso_utc_text(ts: Column | str) -> Column:
    """A timestamp rendered as ISO text with a ``+00:00`` offset.

    The fraction is printed with microsecond precision and omitted when zero, the usual
    ISO rendering of an instant.
    """
    ts = col_of(ts)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNotNull(), F.concat(
        whole, F.when(micros != F.lit("000000"), F.concat(F.lit("."), micros)).otherwise(F.lit("")),
        F.lit("+00:00")))


def normalize_iso_text(c: Column | str) -> Column:
    """ISO text with a trailing ``Z`` rewritten to ``+00:00``; other text unchanged."""
    c = col_of(c)
    return F.when(c.endswith("Z"), F.concat(F.regexp_replace(c, "Z$", ""), F.lit("+00:00"))
                  ).otherwise(c)


def utf8(c: Column | str) -> Column:
    """Binary decoded as UTF-8 text."""
    return col_of(c).cast("string")


def truncate_text(c: Column | str, n: int) -> Column:
    """First ``n`` characters; NULL stays NULL."""
    return F.substring(col_of(c), 1, n)


def json_int_text(c: Column | str) -> Column:
    """Id text from a JSON scalar read as string: integral numbers lose a ``.0`` tail."""
    c = col_of(c)
    return F.when(c.rlike(r"^-?\d+\.0+$"), F.regexp_extract(c, r"^(-?\d+)", 1)).otherwise(c)


def lenient_bool_text(c: Column | str) -> Column:
    """``true``, ``1`` or ``yes`` (any case, stripped) give true; other text false."""
    return F.lower(strip(c)).isin("true", "1", "yes")
