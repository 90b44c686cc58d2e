"""Counts of people with noise, so that nobody can tell whether a certain person was among them.

One person changes the counts by a bounded number, and noise of a scale to match hides that
change.  Each release spends some of a budget, since many noisy answers together tell more."""

from __future__ import annotations

import math
import random

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MONTHS_EACH = 3  # in which one person counts


class Ledger:
    """What releases have spent of a budget, one folder of ``path`` for each charge."""

    def __init__(self, spark: SparkSession, path: str, budget: float = 1.0):
        self.spark, self.path, self.budget = spark, path, budget

    def spent(self) -> list[float]:
        """All charges so far."""
        try:
            return [r["epsilon"] for r in self.spark.read.schema("epsilon double").json(f"{self.path}/charge-*").collect()]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def charge(self, epsilon: float) -> None:
        """Record a charge; raises an error if the budget can't bear it.

        Charges are numbered, and a number that another release has taken meanwhile is refused."""
        spent = self.spent()
        if epsilon <= 0 or sum(spent) + epsilon > self.budget + 1e-9:
            raise ValueError(f"{epsilon} is over what is left of the privacy budget: {self.budget - sum(spent)}")
        self.spark.createDataFrame([(epsilon,)], "epsilon double").coalesce(1).write.json(f"{self.path}/charge-{len(spent):06d}")


def noise(scale: float) -> float:
    """A draw from the two-sided exponential distribution, from the system's secure source."""
    draw = random.SystemRandom()
    return scale * (math.log(1 - draw.random()) - math.log(1 - draw.random()))


def monthly_people(visits: DataFrame, ledger: Ledger, start: str, months: int, epsilon: float = 1.0) -> DataFrame:
    """``admissions_period, n_patients`` for ``months`` months from the date ``start``.

    A person counts once a month, in the first ``MONTHS_EACH`` months with a visit.  Every month gets noise of
    its own, months without visits too.  The charge comes first.  The exact counts, one for each
    month, meet on the driver and are not written."""
    ledger.charge(epsilon)
    first = F.lit(start).cast("date")
    month = F.trunc("admissions_date", "month")
    seen = (visits.where(F.col("patient_id").isNotNull() & (F.col("admissions_date") >= first)
                         & (F.col("admissions_date") < F.add_months(first, months)))
            .select("patient_id", month.alias("month")).distinct())
    nth = F.row_number().over(Window.partitionBy("patient_id").orderBy("month"))
    counts = {r["month"]: r["count"] for r in seen.withColumn("nth", nth).where(F.col("nth") <= MONTHS_EACH)
              .groupBy("month").count().collect()}
    spark = visits.sparkSession
    period = spark.range(months).select(F.add_months(first, F.col("id").cast("int")).alias("month")).orderBy("month").collect()
    rows = [(f"{m:%Y-%m}", round(counts.get(m, 0) + noise(MONTHS_EACH / epsilon))) for (m,) in period]
    return spark.createDataFrame(rows, "admissions_period string, n_patients long").coalesce(1)
