"""Picking values and their holders across assets.

Each rule has an aggregate form, for long data with one row per asset, and an
array form, for a wide row holding one value per asset. Ties always go to the
lowest ``ordinal`` (the earliest asset of the universe list).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str, default: Column | float) -> Column:
    """``numerator / denominator``, or ``default`` when either is NULL or the divisor is 0."""
    d = default if isinstance(default, Column) else F.lit(float(default))
    return F.coalesce(F.try_divide(_col(numerator), _col(denominator)), d)


def nonzero(v: Column | str) -> Column:
    """The value when it is neither NULL nor 0, else NULL."""
    v = _col(v)
    return F.when(v != 0, v)


def arg_greatest(name: Column | str, value: Column | str, ordinal: Column | str) -> Column:
    """Aggregate: the name at the greatest value. NULLs skipped, zeros count.

    All NULL gives NULL. Ties go to the lowest ordinal.
    """
    v = _col(value)
    return F.min_by(_col(name), F.when(v.isNotNull(), F.struct((-v).alias("v"), _col(ordinal).alias("o"))))


def arg_least(name: Column | str, value: Column | str, ordinal: Column | str) -> Column:
    """Aggregate: the name at the least value. NULLs skipped, zeros count."""
    v = _col(value)
    return F.min_by(_col(name), F.when(v.isNotNull(), F.struct(v.alias("v"), _col(ordinal).alias("o"))))


def arg_least_nonzero(name: Column | str, value: Column | str, ordinal: Column | str) -> Column:
    """Aggregate: the name at the least value that is neither NULL nor 0.

    Negatives count; NULL when there is no such value.
    """
    v = _col(value)
    return F.min_by(_col(name), F.when(v != 0, F.struct(v.alias("v"), _col(ordinal).alias("o"))))


def least_nonzero(value: Column | str) -> Column:
    """Aggregate: the least value that is neither NULL nor 0, else 0."""
    return F.coalesce(F.min(nonzero(value)), F.lit(0.0))


def greatest_of(value: Column | str) -> Column:
    """Aggregate: the greatest value, NULLs skipped, zeros counted."""
    return F.max(_col(value))


def least_of(value: Column | str) -> Column:
    """Aggregate: the least value, NULLs skipped, zeros counted."""
    return F.min(_col(value))


# Array forms over ``array(struct(name, value, ordinal))`` -------------------


def pairs(names: list[str], values: list[Column]) -> Column:
    """``array(struct(name, value, ordinal))`` for a wide row, ordinal = list position."""
    return F.array(
        *[
            F.struct(F.lit(n).alias("name"), v.cast("double").alias("value"), F.lit(i).alias("ordinal"))
            for i, (n, v) in enumerate(zip(names, values))
        ]
    )


def array_arg_greatest(items: Column) -> Column:
    """Array form of ``arg_greatest``: the name at the greatest value."""
    keyed = F.transform(
        F.filter(items, lambda p: p["value"].isNotNull()),
        lambda p: F.struct((-p["value"]).alias("k"), p["ordinal"].alias("o"), p["name"].alias("name")),
    )
    return F.array_min(keyed)["name"]


def array_arg_least_nonzero(items: Column) -> Column:
    """Array form of ``arg_least_nonzero``."""
    keyed = F.transform(
        F.filter(items, lambda p: p["value"] != 0),
        lambda p: F.struct(p["value"].alias("k"), p["ordinal"].alias("o"), p["name"].alias("name")),
    )
    return F.array_min(keyed)["name"]


def array_least_nonzero(values: Column) -> Column:
    """Array form of ``least_nonzero`` over an array of numbers."""
    return F.coalesce(F.array_min(F.filter(values, lambda x: x != 0)), F.lit(0.0))


def arg_greatest_by_suffix(wide, suffix: str) -> Column:
    """Array form of ``arg_greatest`` over a wide row: the name (column name
    without ``suffix``) of the greatest value among the columns of ``wide``
    ending in ``suffix``, in column order, values read as DOUBLE."""
    cols = [c for c in wide.columns if c.endswith(suffix)]
    return array_arg_greatest(pairs([c[: -len(suffix)] for c in cols], [F.col(f"`{c}`") for c in cols]))


def greatest_by_suffix(wide, suffix: str) -> Column:
    """The greatest value among the columns of ``wide`` ending in ``suffix``
    (NULLs skipped; NULL when all are NULL)."""
    cols = [F.col(f"`{c}`").cast("double") for c in wide.columns if c.endswith(suffix)]
    return F.greatest(*cols) if len(cols) > 1 else cols[0]
