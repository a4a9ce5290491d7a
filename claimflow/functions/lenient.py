"""Lenient typing of JSON document fields, evaluated on a VARIANT column.

The rules depend on the JSON type of a value (the number ``42.9`` truncates to 42 while the text
``"42.9"`` is not an integer), so documents are parsed once with ``try_parse_json`` and each
field's type is read with ``schema_of_variant``. All helpers return native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.text import empty_to_null, strip

_NUMERIC = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parse_doc(body: Column | str) -> Column:
    """A JSON document as VARIANT; malformed text gives NULL."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def unwrap(v: Column, wrapper: str = "data") -> Column:
    """The value under ``wrapper`` when the document is wrapped, else the document itself."""
    inner = F.try_variant_get(v, f"$.{wrapper}", "variant")
    return F.when(inner.isNotNull() & F.schema_of_variant(inner).startswith("OBJECT"),
                  inner).otherwise(v)


def jtype(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` (``STRING``, ``BIGINT``, ``BOOLEAN``, ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def as_text(v: Column, path: str) -> Column:
    """Value as given, as text; empty text gives NULL."""
    return empty_to_null(F.try_variant_get(v, path, "string"))


def as_long(v: Column, path: str) -> Column:
    """An id or count: JSON numbers truncate, numeric text is read."""
    return F.try_variant_get(v, path, "bigint")


def as_int(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "int")


def lenient_text(v: Column, path: str) -> Column:
    """Text rule: strings stripped (empty gives NULL); booleans ``True``/``False``; numbers
    their text."""
    t = jtype(v, path)
    s = F.try_variant_get(v, path, "string")
    return (F.when(t == "STRING", empty_to_null(strip(s)))
            .when(t == "BOOLEAN", F.when(s == "true", F.lit("True")).otherwise(F.lit("False")))
            .when(t.rlike(_NUMERIC), s))


def lenient_long(v: Column, path: str) -> Column:
    """Integer rule: numbers truncate toward zero, booleans give 1/0, whole-number text is
    read, any other text and numbers out of range give NULL."""
    t = jtype(v, path)
    s = F.try_variant_get(v, path, "string")
    whole_text = strip(s).rlike(r"^[+-]?\d+$")
    return (F.when(t == "BOOLEAN", F.when(s == "true", F.lit(1)).otherwise(F.lit(0)))
            .when(t.rlike(_NUMERIC), F.try_variant_get(v, path, "bigint"))
            .when((t == "STRING") & whole_text, strip(s).try_cast("long")))


def lenient_int(v: Column, path: str) -> Column:
    """The integer rule for 32-bit columns."""
    return lenient_long(v, path).try_cast("int")


def lenient_bool(v: Column, path: str) -> Column:
    """Boolean rule: ``true`` and non-zero numbers are true; text ``true``, ``1`` or ``yes``
    (any case, stripped) is true and any other text false."""
    t = jtype(v, path)
    s = F.try_variant_get(v, path, "string")
    return (F.when(t == "BOOLEAN", s == "true")
            .when(t.rlike(_NUMERIC), F.try_variant_get(v, path, "double") != F.lit(0.0))
            .when(t == "STRING", F.lower(strip(s)).isin("true", "1", "yes")))


def first_item(arr: Column) -> Column:
    """First element of an array, NULL when empty or NULL."""
    return F.get(arr, 0)
