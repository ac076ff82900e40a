"""Column expressions for raw text cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters stripped from both ends of a text cell: space, tab, line feed,
# carriage return, form feed and vertical tab.
BLANKS = " \t\n\r\f\u000b"


def clean_text(col: Column | str) -> Column:
    """Trim surrounding blanks; empty text becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.btrim(c, F.lit(BLANKS))
    return F.when(trimmed != "", trimmed)


def clean_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`clean_text` to the given (default: all string) columns, keeping order."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: clean_text(c) for c in columns})


def in_levels(col: Column | str, levels: list[str]) -> Column:
    """Keep a value only if it is one of ``levels``; anything else becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(levels), c)


def level_position(col: Column | str, levels: list[str]) -> Column:
    """1-based position of a value in ``levels``; null for other values."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), c)
    return F.when(pos > 0, pos.cast("int"))


def null_safe_isin(col: Column | str, values) -> Column:
    """Membership that never passes null unless ``None`` is listed.

    An empty list passes nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    values = list(values)
    concrete = [v for v in values if v is not None]
    if len(concrete) != len(values):
        return c.isNull() | (c.isin(concrete) if concrete else F.lit(False))
    # A plain IN keeps the predicate pushable to the Parquet scan; a null
    # value makes it null, which a filter treats as false.
    return c.isin(concrete) if concrete else F.lit(False)
