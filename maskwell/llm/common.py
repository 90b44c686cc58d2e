"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.session import run_folder

# ASCII white space, which ends a word: space, tab, line feed to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared output root and read it back.

    What follows then starts from files that outlive any executor, and is
    planned with the real sizes."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used.

    Inside a lambda an expression would otherwise run again for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def no_null(text: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")
