"""Sampled pattern rates stay within their stated error of the exact rates."""

from __future__ import annotations

from pyspark.sql import functions as F

from maskwell.operators import approx, detect
from maskwell.sources.tables import raw_tables


def test_within_bound_when_sampling(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tables = raw_tables(spark, folder)
    error = 0.05  # small enough a sample that the larger tables are sampled
    est = approx.approx_rates(tables, error=error, confidence=0.99)
    exact = detect.pattern_rates(tables, sample_size=None)
    joined = est.join(exact, ["table_name", "column_name", "category"], "full")
    row = joined.select(
        F.count("*").alias("n"),
        F.max(F.abs(F.col("match_rate") - F.col("n_matches") / F.col("n_values"))).alias("err"),
        F.sum(((F.col("match_rate").isNull()) != (F.col("n_values") == 0)).cast("int")).alias("bad"),
    ).first()
    assert row["n"] == exact.count()
    assert row["err"] <= error
    assert row["bad"] == 0


def test_required_sample_size():
    assert approx.required_sample(301, 0.01, 0.99) == 55_028
    assert approx.required_sample(1, 0.1, 0.9) < approx.required_sample(1, 0.01, 0.9)
