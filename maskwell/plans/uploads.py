"""Jobs over uploaded CSV files: every file is its own table.

The uploads table is parsed into rows and cells; all files are then profiled,
scored and masked together by grouping on ``upload_id``, so the work spreads
over the cluster by file and by column, whatever the number of files.  Per-file
policies stay data (a join on ``upload_id``, row by row) and are never collected
to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskwell.operators import detect, file_counts, policy, scoring
from maskwell.session import run_folder, written
from maskwell.sources import uploads as up
from maskwell.sources.tables import read_table

KEYS = ("upload_id",)
COUNTS_CONF = "maskwell.upload.counts"
FILES_TOGETHER = 200  # files that one task writes, about


def parsed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Header and data cells of every uploaded file."""
    return up.parse_uploads(read_table(spark, folder, "uploads"))


def upload_profile(parsed: DataFrame) -> DataFrame:
    """Column profile of every file: ``upload_id, ordinal, column_name,
    phi_types, methods, confidence, flagged``."""
    return detect.grouped_profile(parsed.where("column_name is not null"), KEYS, "row_no")


def csv_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded file parsed into cells with their header names."""
    return up.csv_cells(parsed_uploads(spark, folder))


def column_profile_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of every uploaded file."""
    return upload_profile(parsed_uploads(spark, folder))


def _file_sizes(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("row_no") == 0).groupBy("upload_id")
            .agg(F.max("n_rows").alias("n_rows"), F.sum(F.size("names")).cast("int").alias("n_columns")))


def risk_of(rows: DataFrame, prof: DataFrame, uploads: DataFrame) -> DataFrame:
    """One score row per upload (files without columns score 100, A), from its rows and profile."""
    scores = scoring.risk_scores(prof, KEYS)
    flagged = prof.groupBy("upload_id").agg(F.count_if("flagged").cast("int").alias("n_flagged"))
    base = uploads.select("upload_id", "file_name")
    zero = F.lit(0).cast("long")
    return (base.join(_file_sizes(rows), "upload_id", "left")
            .join(flagged, "upload_id", "left").join(scores, "upload_id", "left")
            .select("upload_id", "file_name",
                    F.coalesce("n_rows", zero).alias("n_rows"),
                    F.coalesce("n_columns", F.lit(0)).alias("n_columns"),
                    F.coalesce("n_flagged", F.lit(0)).alias("n_flagged"),
                    F.coalesce("high_count", zero).alias("high_count"),
                    F.coalesce("medium_count", zero).alias("medium_count"),
                    F.coalesce("deductions", zero).alias("deductions"),
                    F.coalesce("score", F.lit(100)).alias("score"),
                    F.coalesce("grade", F.lit("A")).alias("grade")))


def by_upload(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Deal rows to write a file for each upload: all rows of one go to the same task, and tasks grow in
    number with the uploads, since many small files take long however few bytes they have."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-uploads.count() // FILES_TOGETHER)), "upload_id")


def write_reports(reports: DataFrame, uploads: DataFrame, out: str, write_mode: str = "errorifexists") -> DataFrame:
    """Write one report for each upload; returns all of them, read from a single table."""
    stored = written(reports, "upload_risks")
    by_upload(stored, uploads).write.mode(write_mode).partitionBy("upload_id").json(out)
    return stored


def upload_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure score and grade of every uploaded file, with its size; also written as one
    report for each file."""
    uploads = read_table(spark, folder, "uploads")
    rows = up.parse_rows(uploads)
    prof = written(upload_profile(up.cells_of(rows)), "upload_profiles")
    return write_reports(risk_of(rows, prof, uploads), uploads, run_folder(spark, "upload_reports"))


def mask_rows(rows: DataFrame, prof: DataFrame, mode: str = "full") -> DataFrame:
    """Mask the fields of every file by its own policy; fields beyond the header are redacted."""
    resolved = policy.resolve(prof, (mode,), KEYS).select("upload_id", "ordinal", "rule")
    ordered = F.sort_array(F.collect_list(F.struct("ordinal", "rule")))
    policies = written(prof.select("upload_id", "ordinal").join(resolved, ["upload_id", "ordinal"], "left")
                       .groupBy("upload_id").agg(ordered["rule"].alias("rules")), "upload_policies")
    masked = F.transform("fields", lambda x, i: F.when(i >= F.size("names"), F.when(x.isNotNull(), "REDACTED"))
                         .otherwise(policy.apply_rule_column(F.get("rules", i), x, mode)))
    return rows.join(policies, "upload_id", "left").select("upload_id", "row_no", "names", masked.alias("fields"), "n_rows")


def _quoted(c):
    needs = c.rlike('[",\r\n]')
    return F.when(c.isNull(), F.lit("")).when(
        needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def csv_lines(rows: DataFrame) -> DataFrame:
    """Rebuild CSV text lines ``upload_id, row_no, value`` (header is row 0)."""
    fields = F.when(F.col("row_no") == 0, F.col("names")).otherwise(F.col("fields"))
    lines = rows.select("upload_id", "row_no", F.array_join(F.transform(fields, _quoted), ",").alias("line"))
    # readers skip blank lines, so a row of one missing cell is written as an empty quoted field
    return lines.select("upload_id", "row_no", F.when(F.col("line") == "", '""').otherwise(F.col("line")).alias("value"))


def deidentify_uploads(uploads: DataFrame, mode: str = "full",
                       out: str | None = None, write_mode: str = "errorifexists") -> DataFrame:
    """Mask every uploaded file with its own policy; write one masked CSV and
    one report per file (partitioned by ``upload_id``); return the masked cells.

    All lines of a file go to one task, as its whole text did when it was parsed, so every upload
    becomes one file with one header.  Fields beyond a file's header are redacted and
    counted in its report.  Raw cells go to a folder of their own, never under
    ``out``."""
    spark = uploads.sparkSession
    out = out or run_folder(spark, f"uploads_{mode}")
    rows = written(up.parse_rows(uploads), "uploads_raw")
    uploads = written(uploads.select("upload_id", "file_name"), "upload_names")
    prof = written(upload_profile(up.cells_of(rows)), "upload_profiles")
    masked = written(mask_rows(rows, prof, mode), "uploads_masked")
    up.csv_cells(up.cells_of(masked)).write.mode(write_mode).parquet(f"{out}/cells")
    (by_upload(csv_lines(masked), uploads).sortWithinPartitions("upload_id", "row_no")
     .select("upload_id", "value").write.mode(write_mode).partitionBy("upload_id").text(f"{out}/files"))
    extra = F.filter("fields", lambda x, i: (i >= F.size("names")) & x.isNotNull())
    extra_fields = (masked.where(F.size("fields") > F.size("names")).groupBy("upload_id")
                    .agg(F.sum(F.size(extra)).alias("n_extra_fields")))
    reports = risk_of(rows, prof, uploads).join(extra_fields, "upload_id", "left").fillna(0, ["n_extra_fields"])
    write_reports(reports, uploads, f"{out}/reports", write_mode)
    return spark.read.parquet(f"{out}/cells")


def deidentify_uploads_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full-mode masking of every uploaded file, each written beside its report."""
    return deidentify_uploads(read_table(spark, folder, "uploads"), "full")


def upload_pattern_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Value-pattern counts per column name over the current file of every upload feed.

    Runs that share the folder named by ``maskwell.upload.counts`` read only files that came since
    the last one; without it, this run counts all current files."""
    uploads = read_table(spark, folder, "uploads")
    store = spark.conf.get(COUNTS_CONF, None) or run_folder(spark, "upload_counts")
    file_counts.count_new_files(uploads, store)
    return file_counts.current_totals(uploads, store)
