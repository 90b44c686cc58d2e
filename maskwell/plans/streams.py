"""Streaming jobs over a folder of tables, run to completion on the files
present (``availableNow``), each with its own checkpoint and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskwell.operators import detect, typed
from maskwell.plans.deid import resolve_policy
from maskwell.plans.detection import local_profile
from maskwell.session import run_folder
from maskwell.sources.tables import raw_table, read_table
from maskwell.streaming import jobs


def _pattern(table: str) -> str:
    """A table's name as a pattern: Spark streams from a pattern whether it matches a single
    file or a folder of part files, but takes a plain path for a folder."""
    return f"{table}.parque[t]"


def stream_deid_intake_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Mask intake forms as a stream with a Full policy resolved and saved in advance."""
    root = run_folder(spark, "stream_deid_intake_forms")
    table = raw_table(spark, folder, "intake_forms")
    rules_ = resolve_policy(local_profile(detect.profile([table])), "full")
    jobs.save_policy(spark, rules_, "full", f"{root}/policy")
    q = jobs.stream_deidentify(spark, folder, _pattern("intake_forms"), table.df.schema,
                               f"{root}/policy", f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def stream_publish_medical_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish masked visit lines as a stream, quarantining bad lines."""
    root, lookup = run_folder(spark, "stream_publish_medical_records"), run_folder(spark, "patient_lookup")
    patients = read_table(spark, folder, "patients")
    known = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    known.write.parquet(f"{lookup}/known")
    typed.check_patients(patients).accepted().select("patient_id").write.parquet(
        f"{lookup}/accepted")
    schema = read_table(spark, folder, "medical_records").schema
    q = jobs.stream_publish_visits(spark, folder, _pattern("medical_records"), schema,
                                   spark.read.parquet(f"{lookup}/known"),
                                   spark.read.parquet(f"{lookup}/accepted"),
                                   f"{root}/published", run_folder(spark, "visits_quarantine"),
                                   f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/published").drop("batch")


def stream_pattern_rates_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Running value-pattern counts per intake column, kept as forms arrive."""
    root = run_folder(spark, "stream_pattern_rates_intake")
    schema = read_table(spark, folder, "intake_forms").schema
    q = jobs.stream_pattern_counts(spark, folder, _pattern("intake_forms"), schema, f"{root}/out",
                                   f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out/rates")


def stream_deid_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Mask uploaded CSV files as a stream, each under the Full policy of its own columns."""
    root = run_folder(spark, "stream_deid_uploads")
    schema = read_table(spark, folder, "uploads").schema
    q = jobs.stream_mask_uploads(spark, folder, _pattern("uploads"), schema, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out/batch=*/cells")


def stream_intake_forms_once(spark: SparkSession, folder: str) -> DataFrame:
    """Store every intake form once, however often the feed delivers it."""
    root = run_folder(spark, "stream_intake_forms_once")
    schema = read_table(spark, folder, "intake_forms").schema
    q = jobs.stream_forms_once(spark, folder, _pattern("intake_forms"), schema, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")
