"""Learn how the values of a column are usually written, and find those written otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.operators.detect import Table
from maskwell.session import written

USUAL = 0.01  # of a column's values that must share a usual shape
COVERED = 0.95  # of a column's values that must have one, or else the column is free text


def shape(text: Column) -> Column:
    """How a text is written: ``A`` for an upper-case letter, ``a`` for a run of lower-case ones, ``9`` for a digit."""
    for letters, sign in ((r"\p{Ll}+", "a"), (r"\p{Lu}", "A"), (r"\p{Nd}", "9")):
        text = F.regexp_replace(text, letters, sign)
    return text


def _values(table: Table) -> DataFrame:
    """``table_name, column_name, value`` of all text columns, without nulls."""
    texts = [f.name for f in table.df.schema.fields if f.dataType.typeName() == "string"]
    return table.df.select(F.lit(table.name).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in texts]))).where("value is not null")


def rare_shapes(table: Table, usual: float = USUAL, covered: float = COVERED) -> DataFrame:
    """``table_name, column_name, value, shape, n_rows`` for the values of unusual shape.

    The first pass counts shapes by a digest, so that long notes are not shuffled.  The usual shapes, at
    most one over ``usual`` for each column, are then taken out of a second pass, in which free-text
    columns are left out."""
    values, digest = _values(table), F.md5(shape(F.col("value")))
    counts = written(values.groupBy("column_name", digest.alias("known")).agg(F.count("*").alias("n")), "shape_counts")
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    often = counts.join(totals, "column_name").where(F.col("n") >= usual * F.col("total"))
    tidy = (often.groupBy("column_name", "total").agg(F.sum("n").alias("n"), F.collect_list("known").alias("usual"))
            .where(F.col("n") >= covered * F.col("total")).select("column_name", "usual"))
    return (values.join(F.broadcast(tidy), "column_name").where(~F.array_contains("usual", digest))
            .groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n_rows"))
            .select("table_name", "column_name", "value", shape(F.col("value")).alias("shape"), "n_rows"))
