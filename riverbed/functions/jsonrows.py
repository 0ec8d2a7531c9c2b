"""Rendering rows as JSON messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col: Column | str) -> Column:
    """A double with NaN and the infinities replaced by null (JSON has no spelling for them)."""
    c = F.col(col) if isinstance(col, str) else col
    bad = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(c)


def json_object(columns: Iterable[str], float_columns: Iterable[str] = ()) -> Column:
    """One JSON object per row with the given columns in order.

    Null fields are written as ``null`` rather than omitted; floating columns
    listed in ``float_columns`` write NaN and infinities as ``null``.
    """
    floats = set(float_columns)
    fields = [finite_or_null(c).alias(c) if c in floats else F.col(c) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
