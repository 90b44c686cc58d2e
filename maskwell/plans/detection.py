"""Detection and scoring jobs over the raw tables of a folder.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``<table>.parquet``) and returns a DataFrame.  They read the five raw tables
(patients, medical_records, insurance, intake_forms, uploads) unless stated
otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskwell.functions import rules
from maskwell.operators import approx, detect, policy, report, scoring, shapes
from maskwell.session import run_folder
from maskwell.sources.tables import ORDER_KEYS, RAW_TABLES, RECORD_TABLES, raw_tables, read_table


def local_profile(prof: DataFrame) -> DataFrame:
    """Materialize a profile (one row per column) as a small local DataFrame so
    that later stages reuse it without scanning the tables again."""
    rows = prof.collect()
    return prof.sparkSession.createDataFrame(rows, detect.PROFILE_SCHEMA)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column by header keywords and by its first 50 non-missing values."""
    return detect.profile(raw_tables(spark, folder))


def column_profile_full_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column by header keywords and by all of its values."""
    return detect.profile(raw_tables(spark, folder), sample_size=None)


def header_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Header-keyword categories of every column name; values are never read."""
    return detect.header_categories(spark, raw_tables(spark, folder))


def value_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's first 50 non-missing values as text, in table row order."""
    parts = []
    for t in raw_tables(spark, folder):
        names = {i + 1: f.name for i, f in enumerate(t.profiled())}
        name_col = F.element_at(F.create_map(*[x for k, v in names.items()
                                               for x in (F.lit(k), F.lit(v))]), F.col("ordinal"))
        parts.append(detect.sample_values(t).select("table_name", name_col.alias("column_name"),
                                                    F.col("position").cast("int"), "value"))
    return reduce(DataFrame.unionByName, parts)


def pattern_rates_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Per column sample and value pattern: sample size, matches and hit."""
    return detect.pattern_rates(raw_tables(spark, folder)).select(
        "table_name", "column_name", "category", "n_values", "n_matches", "hit")


def pattern_rates_full(spark: SparkSession, folder: str) -> DataFrame:
    """Per column and value pattern over every non-missing value."""
    return detect.pattern_rates(raw_tables(spark, folder), sample_size=None).select(
        "table_name", "column_name", "category", "n_values", "n_matches", "hit")


def approx_pattern_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated match share per column and pattern, within 0.01 of the exact
    share for every row at once with probability 0.99."""
    return approx.approx_rates(raw_tables(spark, folder))


def flagged_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged columns with readable categories, methods and confidence."""
    return detect.flagged_findings(column_profile(spark, folder))


def clean_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that detection leaves unflagged."""
    return detect.clean_columns(column_profile(spark, folder))


def categories_found(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct identifier categories per table, with the number of columns."""
    return detect.categories_found(column_profile(spark, folder))


def sample_vs_full_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose sampled and full-scan profiles differ."""
    return detect.disagreement(column_profile(spark, folder), column_profile_full_scan(spark, folder))


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure score and grade per raw table; higher is safer."""
    return scoring.risk_scores(local_profile(column_profile(spark, folder)))


def residual_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Residual score per raw table and mode, from the original profile."""
    return scoring.residual_scores(local_profile(column_profile(spark, folder)))


def score_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Score before and after each mode per raw table, with the signed change."""
    return scoring.score_deltas(local_profile(column_profile(spark, folder)))


def table_row_counts(spark: SparkSession, folder: str, names=RAW_TABLES) -> DataFrame:
    """``table_name, n_rows`` for each table (Parquet answers from its footers)."""
    parts = [read_table(spark, folder, n).agg(F.count("*").alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    return reduce(DataFrame.unionByName, parts)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and flagged columns per raw table."""
    prof = local_profile(column_profile(spark, folder))
    return report.dataset_summary(prof, table_row_counts(spark, folder))


def deid_policy(spark: SparkSession, folder: str) -> DataFrame:
    """The Generalize and Full rule of each flagged column of the record tables."""
    prof = detect.profile(raw_tables(spark, folder, RECORD_TABLES))
    return policy.resolve(prof, ("generalize", "full")).select(
        "table_name", "column_name", "mode", "rule_order", "rule")


def column_actions_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit advice per flagged column of the record tables."""
    return report.audit_actions(detect.profile(raw_tables(spark, folder, RECORD_TABLES)))


def column_actions_generalize(spark: SparkSession, folder: str) -> DataFrame:
    """Generalize treatments and applied rule per flagged column of the record tables."""
    return report.generalize_actions(detect.profile(raw_tables(spark, folder, RECORD_TABLES)))


def column_actions_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full rule per flagged column of the record tables, showing unchanged ones."""
    return report.full_actions(detect.profile(raw_tables(spark, folder, RECORD_TABLES)))


def compliance_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report as data for every record table and mode, written as a table."""
    prof = local_profile(detect.profile(raw_tables(spark, folder, RECORD_TABLES)))
    rows = report.compliance_report(prof, table_row_counts(spark, folder, RECORD_TABLES), rules.MODES)
    out = run_folder(spark, "compliance_report")
    rows.write.parquet(out)
    return spark.read.parquet(out)


# ---- reference SQL -------------------------------------------------------------
#
# Standard SQL, runnable on DuckDB over the raw tables registered under their
# names, stating what value_sample returns for the declared raw layouts.

RAW_LAYOUTS = {
    "patients": ("patient_id", "first_name", "last_name", "ssn", "dob", "gender", "address",
                 "city", "state", "zip", "phone"),
    "medical_records": ("line_no", "patient_id", "admissions_date", "diagnosis", "medication",
                        "pcp"),
    "insurance": ("line_no", "patient_id", "provider", "member_id", "group_number",
                  "policy_effective_date"),
    "intake_forms": ("form_id", "patient_id", "submitted_at", "received_at", "email",
                     "contact_number", "portal_url", "ip_addr", "device_serial", "mrn",
                     "emergency_contact", "ethnicity", "nursing_unit", "license_plate",
                     "last_updated", "notes"),
    "uploads": ("upload_id", "file_name", "uploaded_at", "body"),
}


def _sample_sql(table: str, order_key: str, columns) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in rules.MISSING_TOKENS)
    cells = "\n    UNION ALL\n    ".join(
        f"SELECT '{c}' AS column_name, {order_key} AS o, CAST({c} AS VARCHAR) AS value FROM {table}"
        for c in columns)
    return (f"SELECT '{table}' AS table_name, column_name, CAST(position AS INTEGER) AS position, value\n"
            f"FROM (SELECT column_name, value, row_number() OVER (PARTITION BY column_name\n"
            f"             ORDER BY o NULLS FIRST, value) AS position\n"
            f"      FROM ({cells})\n"
            f"      WHERE value IS NOT NULL AND value <> '' AND value NOT IN ({tokens}))\n"
            f"WHERE position <= {rules.SAMPLE_SIZE}")


VALUE_SAMPLE_SQL = "\nUNION ALL\n".join(
    _sample_sql(t, ORDER_KEYS[t], cols) for t, cols in RAW_LAYOUTS.items())


def rare_value_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the record tables that are not written as their column usually is."""
    return reduce(DataFrame.unionByName, map(shapes.rare_shapes, raw_tables(spark, folder, RECORD_TABLES)))
