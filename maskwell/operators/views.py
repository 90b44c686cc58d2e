"""Masked analytics tables: the fixed projections analysts may read instead of
the typed clinical tables, and checks on what they expose.

Tokens are hex digests of a key's decimal text, so equal ids give equal tokens
in every table.  Visits and policies take their patient token from the
patient side of a left join: an unknown or null ``patient_id`` keeps its row
with a null token.  The join is left to the optimizer: adaptive execution
measures the patient side at run time and broadcasts it only below the
broadcast threshold, and splits a skewed partition when one patient (such as
a placeholder id) holds a large share of the visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskwell.functions import masks, rules
from maskwell.operators.integrity import lookup_join
from maskwell.session import written

MEMBER_MASK = "MEMXXXXXX"
GROUP_MASK = "GRPXXXX"
PHYSICIAN_KEEP = 5



def patients_view(patients: DataFrame, digest: str = "sha256") -> DataFrame:
    """Key token, initials of first name and city, redacted last name and
    address, SSN and phone suffixes, birth year and ZIP prefix."""
    return patients.select(
        masks.key_token(F.col("patient_id"), digest).alias("patient_token"),
        masks.prefix_mask(F.col("first_name"), 1).alias("first_name"),
        F.lit(rules.REDACTED).alias("last_name"),
        masks.suffix_mask(F.col("ssn"), rules.SSN_PREFIX).alias("masked_ssn"),
        masks.extract_year(F.col("dob")).alias("birth_year"),
        F.col("gender"),
        F.lit(rules.REDACTED).alias("address"),
        masks.prefix_mask(F.col("city"), 1).alias("city"),
        F.col("state"),
        F.substring(F.col("zip"), 1, rules.ZIP_KEEP).alias("zip_region"),
        masks.suffix_mask(F.col("phone"), rules.PHONE_PREFIX).alias("masked_phone"))


def patient_link(child: DataFrame, patients: DataFrame, digest: str = "sha256") -> DataFrame:
    """Add ``patient_token`` from the patient side of a left join on ``patient_id``."""
    keys = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    keys = (written(keys, "patient_keys")
            .select("patient_id", masks.key_token(F.col("patient_id"), digest).alias("patient_token")))
    return lookup_join(child, keys, "patient_id")


def medical_records_view(visits: DataFrame, patients: DataFrame, digest: str = "sha256") -> DataFrame:
    """Record and patient tokens, admission month, diagnosis, medication and
    the first five characters of the physician's name."""
    linked = patient_link(visits, patients, digest)
    return linked.select(
        masks.key_token(F.col("record_id"), digest).alias("record_token"),
        "patient_token",
        masks.year_month(F.col("admissions_date")).alias("admissions_period"),
        "diagnosis", "medication",
        masks.prefix_mask(F.col("pcp_name"), PHYSICIAN_KEEP).alias("pcp_masked"))


def insurance_view(policies: DataFrame, patients: DataFrame, digest: str = "sha256") -> DataFrame:
    """Policy and patient tokens, insurer, constant member and group masks and
    the policy year."""
    linked = patient_link(policies, patients, digest)
    return linked.select(
        masks.key_token(F.col("insurance_id"), digest).alias("insurance_token"),
        "patient_token", "insurance_provider",
        F.lit(MEMBER_MASK).alias("member_id_masked"),
        F.lit(GROUP_MASK).alias("group_number_masked"),
        masks.extract_year(F.col("policy_effective_date")).alias("policy_effective_year"))


# ---- checks on published tables ---------------------------------------------

def _pairs_cells(df: DataFrame, pairs: Sequence[tuple[str, str]], side: int) -> DataFrame:
    items = [F.struct(F.lit(p[0]).alias("column_name"), F.lit(p[1]).alias("raw_column"),
                      F.col(p[side]).cast("string").alias("value")) for p in pairs]
    return df.select(F.inline(F.array(*items))).where(F.col("value").isNotNull())


def exposure(published: DataFrame, raw: DataFrame, table_name: str,
             pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per (published column, raw column): published rows whose value equals
    some non-null raw value verbatim.  Published values are counted per
    distinct value before the join, so a constant mask is a single row."""
    pub = (_pairs_cells(published, pairs, 0).groupBy("column_name", "raw_column", "value")
           .agg(F.count("*").alias("n")))
    raw_vals = _pairs_cells(raw, pairs, 1).distinct().withColumn("seen", F.lit(True))
    hits = (pub.join(raw_vals, ["column_name", "raw_column", "value"], "left")
            .groupBy("column_name", "raw_column")
            .agg(F.sum(F.when(F.col("seen"), F.col("n")).otherwise(0)).cast("long").alias("n_exposed")))
    all_pairs = published.sparkSession.createDataFrame(list(pairs), "column_name string, raw_column string")
    return all_pairs.join(hits, ["column_name", "raw_column"], "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "raw_column",
        F.coalesce("n_exposed", F.lit(0).cast("long")).alias("n_exposed"))


def token_integrity(child: DataFrame, parent: DataFrame, table_name: str) -> DataFrame:
    """Rows, null tokens, tokens found in the parent and tokens not found."""
    per_token = child.groupBy("patient_token").agg(F.count("*").alias("n"))
    known = parent.select("patient_token").where(F.col("patient_token").isNotNull()).distinct() \
        .withColumn("known", F.lit(True))
    j = per_token.join(known, "patient_token", "left")
    return j.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("patient_token").isNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("n_null_token"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).cast("long").alias("n_matched"),
        F.coalesce(F.sum(F.when(F.col("patient_token").isNotNull() & F.col("known").isNull(), F.col("n"))),
                   F.lit(0)).cast("long").alias("n_unmatched"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def short_token_collisions(patients: DataFrame) -> DataFrame:
    """Short (8-character) tokens shared by two or more distinct patient ids."""
    ids = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    return (ids.withColumn("short_token", masks.short_token(F.col("patient_id").cast("string")))
            .groupBy("short_token")
            .agg(F.count("*").alias("n_ids"), F.min("patient_id").alias("min_patient_id"),
                 F.max("patient_id").alias("max_patient_id"))
            .where(F.col("n_ids") >= 2))
