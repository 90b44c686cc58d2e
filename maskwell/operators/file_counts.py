"""Pattern counts over the current files of many feeds, kept up to date file by file.

Counts add up, so those of each file are stored and later runs read only the files that are new.
A file's counts are one row: either all of them are stored or none, and a run that was cut off is
made good by the next one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.functions import rules
from maskwell.operators import detect
from maskwell.session import written
from maskwell.sources import uploads as up

COUNTERS = ["n_values", *[f"m{i}" for i in range(len(rules.VALUE_PATTERNS))]]
STORED = ("feed string, uploaded_at timestamp, upload_id long, "
          f"columns array<struct<column_name string, {', '.join(f'{c} long' for c in COUNTERS)}>>")


def feed() -> Column:
    """The part of a file's name before its last underscore, or all of it."""
    return F.regexp_extract("file_name", r"(?s)^(.*?)(_[^_]*)?\z", 1)


def version() -> Column:
    """Greater for the later of two files of a feed."""
    return F.struct(F.col("uploaded_at").cast("timestamp").alias("uploaded_at"), "upload_id")


def stored_counts(uploads: DataFrame, store: str) -> DataFrame:
    """What earlier runs stored in the folder ``store``, which is made if there is none."""
    spark = uploads.sparkSession
    spark.createDataFrame([], STORED).write.mode("ignore").parquet(store)
    return spark.read.schema(STORED).parquet(store)


def count_new_files(uploads: DataFrame, store: str) -> DataFrame:
    """Count the files of ``uploads`` that are newer than what ``store`` has of their feeds; returns
    their ``feed, uploaded_at, upload_id``.

    ``uploads`` may hold all files or only those that arrived since.  Of several new files of a feed only
    the latest is read, and older ones than the stored are not read at all."""
    known = stored_counts(uploads, store).groupBy("feed").agg(F.max(version()).alias("known"))
    latest = uploads.groupBy(feed().alias("feed")).agg(F.max(version()).alias("latest"))
    new = written(latest.join(known, "feed", "left").where("known is null or latest > known")
                  .select("feed", "latest.*"), "new_files")
    least, most = new.agg(F.min("upload_id"), F.max("upload_id")).first()
    if least is None:
        return new
    # The range lets the scan skip the bodies of older files.
    bodies = uploads.where(F.col("upload_id").between(least, most)).join(new.select("upload_id"), "upload_id", "left_semi")
    counts = (detect.sample_counts(up.csv_cells(up.parse_uploads(bodies)), ("upload_id", "column_name"))
              .groupBy("upload_id").agg(F.collect_list(F.struct("column_name", *COUNTERS)).alias("columns")))
    (new.join(counts, "upload_id", "left").select("feed", "uploaded_at", "upload_id", F.coalesce("columns", F.array()).alias("columns"))
     .write.mode("append").parquet(store))
    return new


def current_totals(uploads: DataFrame, store: str) -> DataFrame:
    """``column_name, category, n_files, n_values, n_matches`` over the current file of every feed in
    ``store``.  Columns of files without data rows don't count."""
    current = stored_counts(uploads, store).groupBy("feed").agg(F.max_by("columns", version()).alias("columns"))
    wide = (current.select(F.inline("columns")).groupBy("column_name")
            .agg(F.count("*").alias("n_files"), *[F.sum(c).alias(c) for c in COUNTERS]))
    return detect.rates_long(wide, ["column_name", "n_files"]).select(
        "column_name", "category", "n_files", "n_values", "n_matches")
