"""Text forms of cells: how any value is read as text, what counts as missing,
and how a value is stripped before rules look at it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskwell.functions import rules

_ATOMIC = (T.StringType, T.LongType, T.IntegerType, T.ShortType, T.ByteType,
           T.BooleanType, T.DoubleType, T.FloatType, T.DecimalType, T.DateType,
           T.TimestampType, T.TimestampNTZType)


def named(name: str) -> Column:
    """The column with exactly this name, which may hold dots, spaces or back-quotes."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_scannable(dtype: T.DataType) -> bool:
    """Atomic types are read as text and scanned; nested and binary columns are
    matched by header only."""
    return isinstance(dtype, _ATOMIC) and not isinstance(dtype, T.BinaryType)


def as_text(col: Column, dtype: T.DataType) -> Column:
    """The text form of a cell: strings as stored, integers in decimal,
    timestamps as ``yyyy-MM-dd HH:mm:ss`` plus the fraction of a second
    without trailing zeros when it is non-zero (Spark's own cast)."""
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def is_missing(text: Column, tokens: tuple[str, ...] = rules.MISSING_TOKENS) -> Column:
    """True for null, the empty string, or exactly one of the missing tokens."""
    return text.isNull() | (text == F.lit("")) | text.isin(*tokens)


def present(text: Column, tokens: tuple[str, ...] = rules.MISSING_TOKENS) -> Column:
    """The text itself, or null when the cell is missing."""
    return F.when(~is_missing(text, tokens), text)


def strip(text: Column) -> Column:
    """Remove Unicode white space and U+001C..U+001F from both ends."""
    cls = rules.STRIP_CHARS
    return F.regexp_replace(text, F.lit(f"(?U)^{cls}+|{cls}+$"), F.lit(""))


def rstrip_spaces(text: Column) -> Column:
    """Remove trailing ASCII spaces only, as a fixed-length text type does."""
    return F.regexp_replace(text, F.lit(" +$"), F.lit(""))


def ascii_digits(text: Column) -> Column:
    """Keep only the ASCII digits of a text."""
    return F.regexp_replace(text, F.lit("[^0-9]"), F.lit(""))
