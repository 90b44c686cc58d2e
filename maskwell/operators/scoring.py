"""Exposure scores: a heuristic 0..100 grade of how many identifier columns a
table holds (higher is safer), the residual score each mode claims, and the
change between them.  Scores are heuristics, never proof of compliance.

All functions read a column profile (one row per column), so they aggregate a
few hundred rows at most and never touch the data itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.functions import rules


def grade(score: Column) -> Column:
    """Letter grade of a score column."""
    expr = None
    for g, floor in rules.GRADE_FLOORS:
        expr = F.when(score >= floor, F.lit(g)) if expr is None else expr.when(score >= floor, F.lit(g))
    return expr.otherwise(F.lit(rules.LOWEST_GRADE))


def score_of(deductions: Column) -> Column:
    return F.greatest(F.lit(0), F.lit(100) - deductions).cast("int")


def risk_scores(prof: DataFrame, keys: Sequence[str] = ("table_name",)) -> DataFrame:
    """``keys, score, grade, high_count, medium_count, deductions`` per table."""
    agg = prof.groupBy(*keys).agg(
        F.count_if(F.col("flagged") & (F.col("confidence") == "High")).cast("long").alias("high_count"),
        F.count_if(F.col("flagged") & (F.col("confidence") == "Medium")).cast("long").alias("medium_count"))
    ded = (F.col("high_count") * rules.DEDUCTION_HIGH + F.col("medium_count") * rules.DEDUCTION_MEDIUM)
    return (agg.withColumn("deductions", ded.cast("long"))
            .withColumn("score", score_of(F.col("deductions")))
            .select(*keys, "score", grade(F.col("score")).alias("grade"),
                    "high_count", "medium_count", "deductions"))


def _generalize_deduction() -> Column:
    total = F.lit(0)
    for cat, pts in rules.GENERALIZE_RESIDUAL:
        total = total + F.when(F.array_contains("phi_types", cat), pts).otherwise(0)
    low = F.lower(F.col("column_name"))
    city = F.lit(False)
    for w in rules.CITY_WORDS:
        city = city | low.contains(w)
    total = total + F.when(F.array_contains("phi_types", "Geographic") & city,
                           rules.CITY_RESIDUAL).otherwise(0)
    return F.when(F.col("flagged"), total).otherwise(0)


def residual_scores(prof: DataFrame, keys: Sequence[str] = ("table_name",)) -> DataFrame:
    """Residual score per table and mode, from the original profile only:
    audit has none, full always claims 100, generalize loses points per
    flagged column that keeps part of an identifier."""
    gen = (prof.groupBy(*keys).agg(F.sum(_generalize_deduction()).cast("long").alias("deductions"))
           .withColumn("score", score_of(F.col("deductions"))))
    tables = prof.select(*keys).distinct()
    audit = tables.select(*keys, F.lit("audit").alias("mode"), F.lit(None).cast("int").alias("score"),
                          F.lit(None).cast("string").alias("grade"),
                          F.lit(None).cast("long").alias("deductions"))
    full = tables.select(*keys, F.lit("full").alias("mode"), F.lit(100).alias("score"),
                         F.lit("A").alias("grade"), F.lit(0).cast("long").alias("deductions"))
    generalize = gen.select(*keys, F.lit("generalize").alias("mode"), "score",
                            grade(F.col("score")).alias("grade"), "deductions")
    return audit.unionByName(generalize).unionByName(full)


def score_deltas(prof: DataFrame, modes: Sequence[str] = rules.MODES,
                 keys: Sequence[str] = ("table_name",)) -> DataFrame:
    """Before and after scores per table and mode, with the signed change."""
    before = risk_scores(prof, keys).select(*keys, F.col("score").alias("before_score"),
                                            F.col("grade").alias("before_grade"))
    after = (residual_scores(prof, keys).where(F.col("mode").isin(*modes))
             .select(*keys, "mode", F.col("score").alias("after_score"),
                     F.col("grade").alias("after_grade")))
    return (before.join(after, list(keys))
            .select(*keys, "mode", "before_score", "before_grade", "after_score", "after_grade",
                    (F.col("after_score") - F.col("before_score")).cast("int").alias("delta")))


def rescan_scores(rescan_profile: DataFrame, claimed: int = 100) -> DataFrame:
    """Score a values-only re-scan of masked output beside the score Full claims."""
    s = risk_scores(rescan_profile)
    return s.select("table_name", "high_count", "medium_count", "deductions", "score", "grade",
                    F.lit(claimed).alias("claimed_score"))
