"""De-identification jobs: scan a table, score it, transform its flagged
columns and write the result with its report.

Flow of one job (all lazy until the writes):

1. profile the table - one scan; the profile (one row per column) is the only
   thing collected to the driver;
2. resolve the profile into a policy ``{column: rule}`` for the mode;
3. apply the policy in a single projection - no shuffle;
4. write the masked rows as Parquet (the lineage ends there), export them as
   CSV with a header, and write the compliance report as JSON lines beside it.

The returned DataFrame reads the written Parquet back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskwell.functions.text import as_text, is_missing, named
from maskwell.operators import detect, policy, report, scoring
from maskwell.operators.detect import Table
from maskwell.plans.detection import local_profile
from maskwell.session import run_folder
from maskwell.sources import csv_io
from maskwell.sources.tables import RECORD_TABLES, raw_table

SOURCE_ORDER = "__source_order"
EXTRA = "__beyond_header"


def resolve_policy(prof: DataFrame, mode: str, pinned: Mapping[str, str] | None = None
                   ) -> dict[str, str]:
    """``{column: rule}`` of one table for a mode, with ``pinned`` rules winning."""
    rules_ = policy.policy_map(policy.resolve(prof, (mode,)), mode)
    rules_.update(pinned or {})
    return rules_


def profiles(tables: Sequence[Table]) -> dict[str, DataFrame]:
    """Local profiles of several tables, computed in one job."""
    prof = local_profile(detect.profile(list(tables)))
    return {t.name: prof.where(F.col("table_name") == t.name) for t in tables}


def mask_table(table: Table, mode: str, pinned: Mapping[str, str] | None = None,
               keep_order: bool = False, prof: DataFrame | None = None
               ) -> tuple[DataFrame, DataFrame]:
    """Masked rows of a table (lazy) and its profile (local).

    ``keep_order`` appends the table's order key as ``__source_order`` so that
    masked output can be re-scanned in source-row order.  ``prof`` is the
    table's local profile when it is already known."""
    if prof is None:
        prof = local_profile(detect.profile([table]))
    rules_ = resolve_policy(prof, mode, pinned)
    carry = ()
    df = table.df
    if keep_order:
        df = df.withColumn(SOURCE_ORDER, F.col(table.order_by[0]))
        carry = (SOURCE_ORDER,)
    cols = [f.name for f in table.profiled()]
    return policy.deidentify(df, rules_, mode, columns=cols, carry=carry), prof


def write_outputs(masked: DataFrame, prof: DataFrame, name: str, mode: str, out: str,
                  pinned: Mapping[str, str] | None = None) -> DataFrame:
    """Write masked rows (Parquet and CSV) and the report; return the written rows."""
    spark = masked.sparkSession
    masked.write.parquet(f"{out}/data")
    written = spark.read.parquet(f"{out}/data")
    csv_io.csv_sink(written, f"{out}/csv")
    counts = written.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
    report.compliance_report(prof, counts, (mode,), pinned).write.json(f"{out}/report")
    return written


def deidentify_table(spark: SparkSession, table: Table, mode: str, out: str | None = None,
                     pinned: Mapping[str, str] | None = None,
                     prof: DataFrame | None = None) -> DataFrame:
    """Profile, score, transform and write one table; return the masked rows."""
    masked, prof = mask_table(table, mode, pinned, prof=prof)
    out = out or run_folder(spark, f"deid_{mode}_{table.name}")
    return write_outputs(masked, prof, table.name, mode, out, pinned)


def deidentify_csv(spark: SparkSession, path: str, mode: str = "full", order_by: str | None = None,
                   out: str | None = None, multiline: bool = True) -> DataFrame:
    """Profile, score, transform and write the CSV file (or folder of files with one header) at ``path``.

    The sample takes rows in the numeric order of the column ``order_by``, or else as they
    stand in the file.  If rows have fields beyond the header, a last column holds ``REDACTED`` for
    each of them.  Turn ``multiline`` off for large files without quoted line breaks."""
    df = csv_io.csv_scan(spark, path, multiline=multiline, extra=EXTRA)
    columns = tuple(c for c in df.columns if c != EXTRA)
    order = named(order_by).try_cast("decimal(38,0)") if order_by else F.monotonically_increasing_id()
    df = df.withColumn(SOURCE_ORDER, order)
    if df.agg(F.count(EXTRA), F.count(named(columns[0]))).first()[0]:  # Spark can't read the former alone
        name = csv_io.column_names([*columns, "extra_fields"])[-1]
        df = df.withColumn(name, F.array_join(F.transform(EXTRA, lambda x: F.lit("REDACTED")), ","))
        columns += (name,)
    name = path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".csv")
    return deidentify_table(spark, Table(name, df.drop(EXTRA), (SOURCE_ORDER,), columns), mode, out)


def audit_table(spark: SparkSession, table: Table, out: str | None = None) -> DataFrame:
    """Profile and score a table, write only its report, never the data."""
    prof = local_profile(detect.profile([table]))
    counts = table.df.agg(F.count("*").alias("n_rows")).select(F.lit(table.name).alias("table_name"),
                                                               "n_rows")
    counts = spark.createDataFrame(counts.collect(), "table_name string, n_rows long")
    out = out or run_folder(spark, f"audit_{table.name}")
    report.compliance_report(prof, counts, ("audit",)).write.json(f"{out}/report")
    summary = report.dataset_summary(prof, counts)
    return summary.join(scoring.risk_scores(prof), "table_name").select(
        "table_name", "n_rows", "n_columns", "n_flagged", "high_count", "medium_count",
        "deductions", "score", "grade")


# ---- jobs over a folder ------------------------------------------------------

def deid_full_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Full de-identification of the patient export, written with its report."""
    return deidentify_table(spark, raw_table(spark, folder, "patients"), "full")


def deid_generalize_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Generalize de-identification of the patient export, written with its report."""
    return deidentify_table(spark, raw_table(spark, folder, "patients"), "generalize")


def deid_full_medical_records(spark: SparkSession, folder: str) -> DataFrame:
    """Full de-identification of the visit export."""
    return deidentify_table(spark, raw_table(spark, folder, "medical_records"), "full")


def deid_full_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """Full de-identification of the policy export."""
    return deidentify_table(spark, raw_table(spark, folder, "insurance"), "full")


def deid_full_intake_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Full de-identification of the intake form feed."""
    return deidentify_table(spark, raw_table(spark, folder, "intake_forms"), "full")


def deid_generalize_medical_records(spark: SparkSession, folder: str) -> DataFrame:
    """Generalize de-identification of the visit export."""
    return deidentify_table(spark, raw_table(spark, folder, "medical_records"), "generalize")


def deid_generalize_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """Generalize de-identification of the policy export."""
    return deidentify_table(spark, raw_table(spark, folder, "insurance"), "generalize")


def deid_generalize_intake_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Generalize de-identification of the intake form feed."""
    return deidentify_table(spark, raw_table(spark, folder, "intake_forms"), "generalize")


def deid_hash_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Hash mode: every flagged patient value becomes the SHA-256 of its stripped text."""
    return deidentify_table(spark, raw_table(spark, folder, "patients"), "hash")


def deid_mask_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Mask mode: flagged patient values hidden behind type-keeping placeholders."""
    return deidentify_table(spark, raw_table(spark, folder, "patients"), "mask")


def audit_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the patient export: profile, score and report; no data written."""
    return audit_table(spark, raw_table(spark, folder, "patients"))


LINKED_TABLES = ("patients", "medical_records", "insurance")


def deid_full_linked_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Full mode over patients, visits and policies with ``patient_id`` pinned to
    the full token in all three, so the masked tables still join.  Returns the
    row count per (table, patient token) over the three written outputs."""
    root = run_folder(spark, "deid_full_linked")
    tables = [raw_table(spark, folder, name) for name in LINKED_TABLES]
    profs = profiles(tables)
    parts = []
    for t in tables:
        name = t.name
        written = deidentify_table(spark, t, "full", out=f"{root}/{name}",
                                   pinned={"patient_id": "full_token"}, prof=profs[name])
        parts.append(written.select(F.lit(name).alias("table_name"),
                                    F.col("patient_id").alias("patient_token")))
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", "patient_token").agg(F.count("*").alias("n_rows")))


# ---- re-scans of masked output ----------------------------------------------

def _rescan(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    raw = [raw_table(spark, folder, name) for name in RECORD_TABLES]
    profs = profiles(raw)
    tables = []
    for t in raw:
        name = t.name
        masked, _ = mask_table(t, mode, keep_order=True, prof=profs[name])
        tables.append(Table(name, masked, (SOURCE_ORDER,), tuple(f.name for f in t.profiled())))
    return detect.profile(tables, values_only=True, missing_is_null_only=True)


def values_only_rescan(spark: SparkSession, folder: str) -> DataFrame:
    """Values-only re-scan of the Full outputs of the four record tables."""
    return _rescan(spark, folder, "full")


def values_only_rescan_generalize(spark: SparkSession, folder: str) -> DataFrame:
    """Values-only re-scan of the Generalize outputs of the four record tables."""
    return _rescan(spark, folder, "generalize")


def rescan_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of the values-only re-scan of Full output beside Full's claimed 100."""
    return scoring.rescan_scores(local_profile(_rescan(spark, folder, "full")))


# ---- exposure of the Full output -------------------------------------------

def _cells(df: DataFrame, names: Sequence[str], missing_tokens: bool) -> DataFrame:
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    items = [F.struct(F.lit(n).alias("column_name"), as_text(named(n), dtypes[n]).alias("value"))
             for n in names]
    cells = df.select(F.inline(F.array(*items)))
    if missing_tokens:
        return cells.where(~is_missing(F.col("value")))
    return cells.where(F.col("value").isNotNull())


def exposure_of(masked: DataFrame, raw: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per column: non-null masked cells and those equal to some raw value of
    the same column.  Masked cells are counted per distinct value first, so a
    placeholder shared by every row is one row in the join."""
    out_counts = (_cells(masked, names, missing_tokens=False)
                  .groupBy("column_name", "value").agg(F.count("*").alias("n")))
    raw_values = _cells(raw, names, missing_tokens=True).distinct()
    joined = out_counts.join(raw_values.withColumn("seen", F.lit(True)), ["column_name", "value"], "left")
    per_col = joined.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("n_rows_nonnull"),
        F.coalesce(F.sum(F.when(F.col("seen"), F.col("n"))), F.lit(0)).cast("long").alias("n_exposed"))
    all_cols = masked.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return all_cols.join(per_col, "column_name", "left").select(
        "column_name", F.coalesce("n_rows_nonnull", F.lit(0).cast("long")).alias("n_rows_nonnull"),
        F.coalesce("n_exposed", F.lit(0).cast("long")).alias("n_exposed"))


def exposure_check_full_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Raw patient values that survive verbatim in each column of the Full output."""
    t = raw_table(spark, folder, "patients")
    masked, _ = mask_table(t, "full")
    return exposure_of(masked, t.df, [f.name for f in t.profiled()])

