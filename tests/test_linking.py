"""Joins that keep rows: null keys skip the lookup, and tokens from the
linked Full job join exactly as the raw ids did."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from maskwell.operators.integrity import lookup_join
from maskwell.plans import deid
from maskwell.sources.tables import read_table

from helpers import rows_of


def test_lookup_join_keeps_every_row(spark):
    # Made-up rows: a hot key, null keys and a key without a lookup row.
    child = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (None, "d"), (None, "e"),
                                   (7, "f")], "pid long, v string")
    lookup = spark.createDataFrame([(1, "x"), (2, "y")], "pid long, tag string")
    got = rows_of(lookup_join(child, lookup, "pid").select("pid", "v", "tag"))
    assert got == rows_of(spark.createDataFrame(
        [(1, "a", "x"), (1, "b", "x"), (1, "c", "x"), (None, "d", None), (None, "e", None),
         (7, "f", None)], "pid long, v string, tag string"))


def test_linked_tokens_join_like_raw_ids(spark, odd):
    linked = deid.deid_full_linked_tables(spark, odd)
    got = {(r["table_name"], r["patient_token"]): r["n_rows"] for r in linked.collect()}
    want = {}
    for name in ("patients", "medical_records", "insurance"):
        counts = (read_table(spark, odd, name).groupBy("patient_id").count().collect())
        for r in counts:
            pid = r["patient_id"]
            token = None if pid is None else hashlib.sha256(str(pid).encode()).hexdigest()
            want[(name, token)] = want.get((name, token), 0) + r["count"]
    assert got == want
    visits = linked.where(F.col("table_name") == "medical_records")
    people = linked.where(F.col("table_name") == "patients").select("patient_token")
    raw_visits = read_table(spark, odd, "medical_records")
    raw_people = read_table(spark, odd, "patients").select("patient_id").distinct()
    matched = visits.join(people, "patient_token").agg(F.sum("n_rows")).first()[0]
    assert matched == raw_visits.join(raw_people, "patient_id").count()
