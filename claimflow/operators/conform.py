"""Conforming rows to a declared table schema with lenient casts.

``conform_to_schema`` keeps the declared columns only and coerces each to its declared type:
text is stripped first, ISO times with ``Z``, fractions or offsets become UTC instants, numbers
and booleans are read with ``try_cast`` (bad text gives NULL) and booleans also accept
``yes``/``no``. ``align_to_target`` orders a frame like a stored table, casting the shared
columns and keeping extra columns at the end so that an append can extend the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.text import parse_instant, strip

_TRUE = ("true", "1", "yes", "y", "t")
_FALSE = ("false", "0", "no", "n", "f")


def lenient_cast(c: Column, source: T.DataType, target: str) -> Column:
    """``c`` (of type ``source``) as ``target`` (a DDL type name); bad values give NULL."""
    t = target.lower()
    if not isinstance(source, T.StringType):
        if t in ("timestamp", "date") and isinstance(source, (T.TimestampType, T.DateType)):
            return c.cast(t)
        return c.try_cast(t)
    if t == "string":
        return c
    text = F.when(strip(c) != "", strip(c))
    if t == "timestamp":
        return parse_instant(text)
    if t == "date":
        return F.coalesce(F.to_date(parse_instant(text)), text.try_cast("date"))
    if t == "boolean":
        low = F.lower(text)
        return F.when(low.isin(*_TRUE), F.lit(True)).when(low.isin(*_FALSE), F.lit(False))
    if t in ("int", "bigint", "smallint", "tinyint"):
        whole = text.try_cast("double")
        return F.when(whole == F.floor(whole), whole.try_cast(t))
    return text.try_cast(t)


def conform_to_schema(df: DataFrame, schema: dict[str, str],
                      fill_missing: bool = False) -> DataFrame:
    """Declared columns of ``df`` in ``schema`` order, each coerced to its declared type.

    Undeclared columns are dropped. Declared columns the frame lacks are added as typed NULLs
    when ``fill_missing``, else left out.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, target in schema.items():
        if name in types:
            cols.append(lenient_cast(F.col(name), types[name], target).alias(name))
        elif fill_missing:
            cols.append(F.lit(None).cast(target).alias(name))
    return df.select(*cols)


def align_to_target(df: DataFrame, target: T.StructType) -> DataFrame:
    """``df`` with the target's columns first, in its order and types (lenient casts; missing
    ones NULL), followed by the columns the target does not have."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in target.fields:
        if f.name in types:
            cols.append(lenient_cast(F.col(f.name), types[f.name], f.dataType.simpleString())
                        .alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    known = {f.name for f in target.fields}
    return df.select(*cols, *[c for c in df.columns if c not in known])
