"""Which insurance policy was in force on a day.

A patient's policy ends when the next one begins.  Visits of one patient on one day share their
policy, so the search runs over patients and days, not over visits: a patient with very many visits
has one row for each day, and the visits themselves only look theirs up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskwell.session import written


def policy_in_force(visits: DataFrame, policies: DataFrame) -> DataFrame:
    """``visits`` with ``policy``, the ``insurance_id``, ``insurance_provider`` and
    ``policy_effective_date`` of the latest policy that began on or before ``admissions_date``.

    Of policies that begin on one day, the one with the highest ``insurance_id`` counts.  ``policy``
    is null without such a policy, patient or date."""
    policy = F.struct("insurance_id", "insurance_provider", "policy_effective_date")
    known = F.col("patient_id").isNotNull() & F.col("day").isNotNull()
    begun = policies.select("patient_id", F.col("policy_effective_date").alias("day"), policy.alias("policy"))
    seen = visits.select("patient_id", F.col("admissions_date").alias("day"), F.lit(None).alias("policy"))
    days = begun.where(known).unionByName(seen.where(known)).groupBy("patient_id", "day").agg(F.max("policy").alias("policy"))
    so_far = Window.partitionBy("patient_id").orderBy("day")
    # written first, so that a join can split a day with very many visits of one patient
    days = written(days.withColumn("policy", F.last("policy", ignorenulls=True).over(so_far)).where("policy is not null")
                   .select(F.col("patient_id").alias("__patient"), F.col("day").alias("__day"), "policy"), "policy_days")
    whole = F.col("patient_id").isNotNull() & F.col("admissions_date").isNotNull()
    found = visits.where(whole).join(days, (F.col("patient_id") == F.col("__patient"))
                                     & (F.col("admissions_date") == F.col("__day")), "left").drop("__patient", "__day")
    return found.unionByName(visits.where(~whole).withColumn("policy", F.lit(None).cast(days.schema["policy"].dataType)))
