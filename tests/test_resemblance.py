"""Invented registrations against the real ones that they were learned from."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import sqrt

import pytest
from pyspark.sql import functions as F

from maskwell.functions.dates import parse_date
from maskwell.operators.resemblance import dependencies, frequencies, information, resembling_rows
from maskwell.plans.synthetic import REGISTRATION_COLUMNS, synthetic_registrations

from helpers import rows_of


def distances(real, drawn):
    """For all pairs of columns: the distance of their joint shares, and what is allowed."""
    n = len(real)
    for i, j in combinations(range(len(real[0])), 2):
        a, b = (Counter((r[i], r[j]) for r in rows) for rows in (real, drawn))
        yield sum(abs(a[k] - b[k]) for k in a | b) / 2 / n, 0.03 + sqrt(len(a) / n)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_pairs_of_columns_keep_their_shares(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    real = (spark.read.parquet(f"{folder}/registrations.parquet")
            .withColumn("birth_decade", (F.floor(F.year(parse_date(F.col("dob"))) / 10) * 10).cast("int"))
            .select(*REGISTRATION_COLUMNS).collect())
    drawn = synthetic_registrations(spark, folder).collect()
    assert sorted(r["synthetic_id"] for r in drawn) == list(range(1, len(real) + 1))
    assert all(far <= allowed for far, allowed in distances(real, [r[1:] for r in drawn]))


def test_a_column_that_depends_on_two_others(spark):
    # a and b are independent, and c tells whether they are equal: no pair of columns shows it
    df = spark.range(4000).select((F.col("id") % 2).alias("a"), (F.floor(F.col("id") / 2) % 2).alias("b")).selectExpr(
        "a", "b", "if(a = b, 'same', null) as c")
    drawn = resembling_rows(df, ["a", "b", "c"], 1)
    assert drawn.where("(a = b) != (c is not null)").count() == 0
    assert rows_of(drawn) == rows_of(resembling_rows(df.repartition(7), ["a", "b", "c"], 1))
    assert rows_of(drawn) != rows_of(resembling_rows(df, ["a", "b", "c"], 2))


def test_chance_is_no_dependency(spark):
    df = spark.range(3000).select((F.xxhash64("id", F.lit(1)) % 5).alias("a"), (F.xxhash64("id", F.lit(2)) % 5).alias("b"),
                                  F.lit(None).cast("string").alias("c"))
    info = information(frequencies(df, ["a", "b", "c"]), ["a", "b", "c"])
    assert dependencies(info, ["a", "b", "c"]) == [("a", ()), ("b", ()), ("c", ())]


def test_empty_table(spark):
    assert resembling_rows(spark.range(0).selectExpr("id as a", "'x' as b"), ["a", "b"], 1).collect() == []
