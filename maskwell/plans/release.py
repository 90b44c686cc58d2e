"""Jobs that publish tables under stricter limits than the masked analytics views, and that measure
how well people hide in what is published."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskwell.functions import masks, rules
from maskwell.functions.dates import parse_date
from maskwell.operators import anonymity, coverage, free_text, linkage, privacy, release, views
from maskwell.operators.integrity import lookup_join
from maskwell.plans import warehouse
from maskwell.session import run_folder, written
from maskwell.sources.tables import read_table

SECRET_CONF = "maskwell.secret.key"  # Spark hides settings with "secret" in their name from its logs
QUASI_IDENTIFIERS = ("birth_year", "zip_region", "gender", "state")
PUBLISHED_COLUMNS = ("first_name", "masked_ssn", "birth_year", "gender", "city", "state", "zip_region", "masked_phone")
LEDGER_CONF = "maskwell.privacy.ledger"
FIRST_MONTH, MONTHS = "2020-01-01", 84
LEAST_CLASS = 5
OLDEST_BIRTH_YEAR = 1936  # who is born then or earlier is 90 or older at the end of 2026


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the folder that analysts may read, and read it back."""
    return written(df, f"warehouse/analytics/{name}")


def zip_population_suppression(spark: SparkSession, folder: str) -> DataFrame:
    """Masked patients, published without the ZIP prefixes of areas with few residents."""
    people = warehouse.analytics_patients(spark, folder)
    safe = release.suppress_regions(people, read_table(spark, folder, "zip_populations"))
    return publish(safe.select(people.columns), "patients_by_region")


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the groups of people who share birth year, ZIP region, gender and state, for each
    published table."""
    people = written(warehouse.analytics_patients(spark, folder).select("patient_token", *QUASI_IDENTIFIERS)
                     .where("patient_token is not null"), "published_people")
    tables = {"analytics_patients": people,
              "analytics_medical_records": warehouse.analytics_medical_records(spark, folder),
              "analytics_insurance": warehouse.analytics_insurance(spark, folder)}
    members = reduce(DataFrame.union, [
        t.where("patient_token is not null").select(F.lit(name).alias("table_name"), "patient_token")
        for name, t in tables.items()]).distinct()
    sizes = release.class_sizes(members, people, QUASI_IDENTIFIERS, LEAST_CLASS)
    names = spark.createDataFrame([(name,) for name in tables], "table_name string")
    counts = ["n_people", "n_classes", "n_classes_below_k", "n_people_below_k"]
    return names.join(sizes, "table_name", "left").fillna(0, counts).select(
        "table_name", "n_people", "n_classes", "min_class_size", "n_classes_below_k", "n_people_below_k")


def redact_free_text(spark: SparkSession, folder: str) -> DataFrame:
    """Intake notes and diagnoses without the identifiers inside them."""
    texts = [("intake_forms", "form_id", "notes"), ("medical_records", "line_no", "diagnosis")]
    rows = reduce(DataFrame.union, [
        read_table(spark, folder, table).select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                                                free_text.redact(F.col(text)).alias("found"))
        for table, key, text in texts])
    return rows.select("table_name", "row_id", "found.*")


def safe_harbor_visits(spark: SparkSession, folder: str) -> DataFrame:
    """One flat table of visits for researchers: years in place of dates, one group for the very old,
    large ZIP regions only, diagnoses without notes, and keyed tokens.

    The key is the setting ``maskwell.secret.key``, which makes tokens of several releases join, or
    else a new one that is forgotten after the run."""
    secret = spark.conf.get(SECRET_CONF, None)
    secret = secret.encode() if secret else secrets.token_bytes(32)
    patients = warehouse.accepted(spark, folder, "patients").where("patient_id is not null").select(
        "patient_id", F.col("patient_id").alias("known_id"),
        F.greatest(F.year("dob"), F.when(F.col("dob").isNotNull(), OLDEST_BIRTH_YEAR)).alias("birth_year"),
        "gender", "state", F.substring("zip", 1, rules.ZIP_KEEP).alias("zip_region"))
    patients = release.suppress_regions(patients, read_table(spark, folder, "zip_populations"))
    # Read from files, the patients let a join split one with very many visits.  Tokens come last: no
    # file has them beside the ids.
    visits = lookup_join(warehouse.accepted(spark, folder, "medical_records"),
                         written(patients, "typed_patients"), "patient_id")
    return publish(visits.select(
        release.secret_token(F.col("record_id"), "visit", secret).alias("visit_token"),
        release.secret_token(F.col("known_id"), "patient", secret).alias("patient_token"),
        F.year("admissions_date").alias("admission_year"),
        F.substring_index("diagnosis", ";", 1).alias("diagnosis"), "medication", "birth_year", "gender", "state",
        "zip_region"), "safe_harbor_visits")


def visit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Masked visits, each with the masked policy that was in force on the day of admission."""
    visits = warehouse.accepted(spark, folder, "medical_records").select("record_id", "patient_id", "admissions_date")
    covered = coverage.policy_in_force(written(visits, "typed_visits"), warehouse.accepted(spark, folder, "insurance"))
    linked = views.patient_link(covered, warehouse.accepted(spark, folder, "patients"))
    return publish(linked.select(
        masks.key_token(F.col("record_id")).alias("record_token"), "patient_token",
        masks.year_month(F.col("admissions_date")).alias("admissions_period"),
        masks.key_token(F.col("policy.insurance_id")).alias("insurance_token"), "policy.insurance_provider",
        masks.extract_year(F.col("policy.policy_effective_date")).alias("policy_effective_year")), "visit_coverage")


def k_anonymous_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Masked patients whose birth year, ZIP region, gender and state are shared by ``LEAST_CLASS`` of them."""
    people = written(warehouse.analytics_patients(spark, folder).select("patient_token", *QUASI_IDENTIFIERS),
                     "published_people")
    return publish(anonymity.generalised(people, LEAST_CLASS).select("patient_token", *QUASI_IDENTIFIERS),
                   "k_anonymous_patients")


def identifying_column_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of published patient columns that single out a twentieth of all patients."""
    return anonymity.identifying_sets(warehouse.analytics_patients(spark, folder), PUBLISHED_COLUMNS)


def patient_links(spark: SparkSession, folder: str) -> DataFrame:
    """Patients who may have registered again elsewhere, with the probability of each pair."""
    people = linkage.comparable(warehouse.accepted(spark, folder, "patients"), "patient_id", F.col("dob"))
    others = linkage.comparable(read_table(spark, folder, "registrations"), "registration_id", parse_date(F.col("dob")))
    return linkage.link(written(people, "comparable_patients"), written(others, "comparable_registrations"),
                        "patient_id", "registration_id")


def private_monthly_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients seen per month, with noise that hides each single one.

    Releases that share the folder named by ``maskwell.privacy.ledger`` share a budget; without it,
    this release has one of its own."""
    visits = warehouse.accepted(spark, folder, "medical_records").select("patient_id", "admissions_date")
    ledger = privacy.Ledger(spark, spark.conf.get(LEDGER_CONF, None) or run_folder(spark, "privacy_ledger"))
    return publish(privacy.monthly_people(visits, ledger, FIRST_MONTH, MONTHS), "monthly_patients")
