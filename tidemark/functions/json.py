"""Strict JSON reading into typed columns.

A document is parsed once, as the first element of an array that ends with an
element of its own: ``[<document>,{"_end":1}]``. Only a document that is whole
and followed by nothing else gives an array of exactly these two elements.
Truncated text, a bare ``NaN``, single quotes or another member after the
closing brace leave no such array, and then every field reads as NULL.

Flat fields are declared STRING (a JSON string's content unquoted, any other
value as compact JSON text) and objects with keys of their own as
``map<string,string>``, so a string that merely looks like an object has no keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Name of the member that marks the end of a parsed document.
END = "_end"

OBJECT = "map<string,string>"

# Strict reader options: JSON as the standard defines it.
STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

# A decimal number written as text, such as "12", "-0.5" or "9.3e-06".
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_end(doc: Column | str) -> Column:
    """``doc`` as the first of two array elements, the second marking its end."""
    return F.concat(F.lit("["), _col(doc), F.lit(f',{{"{END}":1}}]'))


def parse_strict(doc: Column | str, fields: dict[str, str]) -> Column:
    """Parse ``doc``, keeping the top-level ``fields`` (name to Spark type).

    Give the result a column of its own (``select(parse_strict(...).alias(n))``)
    and read it with ``strict_object``: Catalyst then keeps one parse per
    document instead of inlining the parser into every use.
    """
    ddl = ", ".join(f"`{name}`: {kind}" for name, kind in fields.items())
    return F.from_json(with_end(doc), f"array<struct<{ddl}, `{END}`: int>>", STRICT_OPTIONS)


def strict_object(parsed: Column | str) -> Column:
    """The fields of a parsed document; NULL unless it is one strict JSON object."""
    p = _col(parsed)
    return F.when((F.size(p) == 2) & (F.get(p, F.lit(1))[END] == 1), F.get(p, F.lit(0)))


def is_json(doc: Column | str, parsed: Column | str) -> Column:
    """True when ``doc`` is strict JSON of any kind, False when it isn't or is NULL.

    Objects are judged by their parse; the few other documents (a list, a
    number) are read once more.
    """
    other = F.from_json(F.concat(F.lit("["), _col(doc), F.lit(",0]")), "array<string>", STRICT_OPTIONS)
    is_object = _col(doc).rlike(r"^\s*\{")
    return F.coalesce(F.when(is_object, strict_object(parsed).isNotNull()).otherwise(F.size(other) == 2), F.lit(False))


def json_number(text: Column | str) -> Column:
    """A JSON number, or a string holding a decimal number, as DOUBLE.

    ``text`` is a value as ``parse_strict`` returns it. NULL for
    JSON null, booleans, objects, arrays and any other text, and for numbers
    too large for a DOUBLE.
    """
    t = _col(text)
    number = F.when(t.rlike(DECIMAL_TEXT), F.trim(t).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def json_int(text: Column | str) -> Column:
    """As ``json_number``, rounded to nearest (halves to even), NULL outside INT."""
    return F.bround(json_number(text), 0).try_cast("int")


def is_empty_object(doc: Column) -> Column:
    """True when the text is the empty JSON object ``{}``."""
    return doc.rlike(r"^\s*\{\s*\}\s*$")
