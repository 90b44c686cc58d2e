"""Synthetic patient data at any scale: one patient per row of a driver table.

The jobs read ``customer`` from a folder and give each customer row one
patient (``patient_id = c_custkey + 1``), one to five visits and one policy.
A seed and an as-of date fix every value; partitioning never changes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskwell.functions.dates import parse_date
from maskwell.operators import resemblance, synth
from maskwell.session import run_folder
from maskwell.sources.tables import read_table

DEFAULT_SEED = 42
DEFAULT_AS_OF = dt.date(2026, 12, 31)
REGISTRATION_COLUMNS = ("clinic", "gender", "birth_decade", "language", "coverage", "department")


def _keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer").select(F.col("c_custkey").alias("key"))


def gen_patients(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Synthetic patients, one per customer row, in the raw patients layout."""
    return synth.patients(_keys(spark, folder), seed, as_of)


def gen_medical_records(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One to five synthetic visits per customer row."""
    return synth.medical_records(_keys(spark, folder), seed, as_of)


def gen_insurance(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One synthetic policy per customer row."""
    return synth.insurance(_keys(spark, folder), seed, as_of)


def generate_dataset(spark: SparkSession, keys: DataFrame, out: str, seed: int = DEFAULT_SEED,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the three related raw tables under ``out`` and return their row counts."""
    tables = {"patients": synth.patients(keys, seed, as_of),
              "medical_records": synth.medical_records(keys, seed, as_of),
              "insurance": synth.insurance(keys, seed, as_of)}
    parts = []
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}.parquet")
        parts.append(spark.read.parquet(f"{out}/{name}.parquet").agg(F.count("*").alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "n_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def generate_synthetic_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Generate and write patients, visits and policies for every customer row."""
    return generate_dataset(spark, _keys(spark, folder), run_folder(spark, "synthetic"))


def synthetic_registrations(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Invented registrations, as many as there are real ones, in which clinic, gender, decade of
    birth, language, coverage and department go together as they really do."""
    decade = (F.floor(F.year(parse_date(F.col("dob"))) / 10) * 10).cast("int")
    people = read_table(spark, folder, "registrations").withColumn("birth_decade", decade)
    return resemblance.resembling_rows(people, REGISTRATION_COLUMNS, seed)
