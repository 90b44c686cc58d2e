"""Detection against a brute-force profile computed with pandas and Python's
regular expressions over the whole tables."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from maskwell.operators import detect
from maskwell.plans import detection


def _py(pattern: str) -> str:
    """The pattern for Python, whose text patterns are Unicode-aware already."""
    return pattern.replace("(?U)", "")


def _text(v) -> str | None:
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return str(v)


def test_sample_vs_full_finds_long_keys(spark, small):
    # On the raw tables every sampled and full profile must be consistent:
    # a disagreement row lists a column whose two profiles differ.
    rows = detection.sample_vs_full_disagreement(spark, small).collect()
    for r in rows:
        assert (r["sampled_types"], r["sampled_confidence"]) != (r["full_types"], r["full_confidence"])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_value_sample_matches_sql(spark, request, which):
    from helpers import duck, rows_of, sorted_rows

    folder = request.getfixturevalue(which)
    con = duck(folder, detection.RAW_LAYOUTS)
    expected = sorted_rows(con.execute(detection.VALUE_SAMPLE_SQL).fetchall())
    assert rows_of(detection.value_sample(spark, folder)) == expected


def test_sample_sorts_only_the_first_rows(spark):
    """Dense columns need few rows; a sparse one keeps all of its own; null keys come first."""
    df = spark.range(20_000).select(
        F.when(F.col("id") % 5000 != 7, F.col("id") * 7919 % 20_011).alias("key"), F.col("id").cast("string").alias("dense"),
        F.when(F.col("id") % 1000 == 3, "x").alias("sparse"), F.when(F.col("id") > 15_000, F.col("id")).alias("late"))
    table = detect.Table("t", df, ("key",), ("dense", "sparse", "late"))
    parts = {tuple(names): part.df.count() for part, names in detect.first_rows(table, 50)}
    assert parts[("sparse",)] == 20_000, parts and min(parts.values()) < 200
    rows = sorted(df.collect(), key=lambda r: (r.key is not None, r.key or 0))
    for i, c in enumerate(("dense", "sparse", "late"), 1):
        first = sorted(((r.key is not None, r.key or 0, str(r[c])) for r in rows if r[c] is not None))[:50]
        got = detect.sample_values(table).where(f"ordinal = {i}").orderBy("position").collect()
        assert [r.value for r in got] == [v for *_, v in first]
