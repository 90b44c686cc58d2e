"""Readers for the raw clinical tables.

Each raw table is one Parquet dataset named ``<table>.parquet`` inside a
folder.  ``ORDER_KEYS`` gives the column that orders each table's rows for
sampling (ties are broken by the value text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maskwell.operators.detect import Table

# Raw tables, in reporting order, and the key that gives each its row order.
RAW_TABLES = ("patients", "medical_records", "insurance", "intake_forms", "uploads")
RECORD_TABLES = ("patients", "medical_records", "insurance", "intake_forms")
ORDER_KEYS = {
    "patients": "patient_id",
    "medical_records": "line_no",
    "insurance": "line_no",
    "intake_forms": "form_id",
    "uploads": "upload_id",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_table(spark: SparkSession, folder: str, name: str) -> Table:
    """A raw table with its row order, ready for profiling."""
    return Table(name, read_table(spark, folder, name), (ORDER_KEYS[name],))


def raw_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> list[Table]:
    """Several raw tables, in the given order."""
    return [raw_table(spark, folder, n) for n in names]
