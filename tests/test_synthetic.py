"""Synthetic tables: one patient per key row, one to five visits and one
policy per patient, the same rows for the same seed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from maskwell.plans import synthetic
from maskwell.sources.tables import read_table

from helpers import rows_of


def test_shapes_and_keys(spark, small):
    n = read_table(spark, small, "customer").count()
    p = synthetic.gen_patients(spark, small)
    assert p.count() == n
    assert p.select("patient_id").distinct().count() == n
    v = synthetic.gen_medical_records(spark, small)
    per = v.groupBy("patient_id").count()
    stats = per.agg(F.min("count"), F.max("count"), F.count("*")).first()
    assert stats[0] >= 1 and stats[1] <= 5 and stats[2] == n
    assert v.join(p, "patient_id", "left_anti").count() == 0
    i = synthetic.gen_insurance(spark, small)
    assert i.count() == n and i.join(p, "patient_id", "left_anti").count() == 0


def test_seeded(spark, small):
    a = synthetic.gen_patients(spark, small, seed=7)
    b = synthetic.gen_patients(spark, small, seed=7)
    c = synthetic.gen_patients(spark, small, seed=8)
    assert rows_of(a) == rows_of(b)
    assert rows_of(a) != rows_of(c)


def test_values_look_like_identifiers(spark, small):
    p = synthetic.gen_patients(spark, small)
    row = p.agg(F.min(F.col("ssn").rlike(r"^\d{3}-\d{2}-\d{4}$").cast("int")),
                F.min(F.col("zip").rlike(r"^\d{5}$").cast("int")),
                F.min(F.col("dob").rlike(r"^\d{4}-\d{2}-\d{2}$").cast("int"))).first()
    assert tuple(row) == (1, 1, 1)


LEAP_DAY = dt.date(2024, 2, 29)
