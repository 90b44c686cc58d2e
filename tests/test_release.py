"""Tables published under limits on small areas, guessable tokens and small groups."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from maskwell.operators import release
from maskwell.plans import release as jobs
from maskwell.plans import warehouse
from maskwell.sources.tables import read_table


def test_regions_need_more_than_the_threshold(spark):
    people = spark.createDataFrame([(1, "100"), (2, "101"), (3, None), (4, "1"), (5, "102")], "id int, zip_region string")
    areas = spark.createDataFrame([("10001", 20_000), ("10101", 20_000), ("10101", 1)], "zip string, population long")
    assert rows_of(release.suppress_regions(people, areas)) == [
        (1, "000"), (2, "101"), (3, None), (4, "000"), (5, "000")]


def test_tokens_need_the_key(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    token = lambda kind, key: [r[0] for r in ids.select(release.secret_token(F.col("id"), kind, key)).collect()]
    a = token("visit", b"one")
    assert a[0] == a[1] != a[2] and a[3] is None
    assert not set(a[:3]) & set(token("visit", b"two")[:3] + token("patient", b"one")[:3])


def test_class_sizes(spark):
    people = spark.createDataFrame([("a", 1), ("b", 1), ("c", None), ("d", None), ("e", 2)], "patient_token string, x int")
    members = spark.createDataFrame([("t", p) for p in "abcde"] + [("u", "e")], "table_name string, patient_token string")
    assert rows_of(release.class_sizes(members, people, ["x"], 2)) == [("t", 5, 3, 1, 1, 1), ("u", 1, 1, 1, 1, 1)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_published_regions(spark, request, folder):
    folder = request.getfixturevalue(folder)
    people = defaultdict(int)
    for r in read_table(spark, folder, "zip_populations").collect():
        people[(r.zip or "")[:3]] += r.population or 0
    expected = [r.asDict() for r in warehouse.analytics_patients(spark, folder).collect()]
    for r in expected:
        if r["zip_region"] is not None and people[r["zip_region"]] <= 20_000:
            r["zip_region"] = "000"
    found = [r.asDict() for r in jobs.zip_population_suppression(spark, folder).collect()]
    key = lambda r: (r["patient_token"] or "", str(r))
    assert sorted(found, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_group_sizes_of_published_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    who = {r.patient_token: (r.birth_year, r.zip_region, r.gender, r.state)
           for r in warehouse.analytics_patients(spark, folder).collect()}
    expected = []
    for job in (warehouse.analytics_patients, warehouse.analytics_medical_records, warehouse.analytics_insurance):
        tokens = {r.patient_token for r in job(spark, folder).collect()} - {None}
        sizes = Counter(who[t] for t in tokens).values()
        below = [n for n in sizes if n < 5]
        expected.append((job.__name__, len(tokens), len(sizes), min(sizes, default=None), len(below), sum(below)))
    assert rows_of(jobs.reidentification_risk(spark, folder)) == sorted(expected)


def test_visits_for_researchers(spark, odd):
    found = jobs.safe_harbor_visits(spark, odd)
    visits = warehouse.accepted(spark, odd, "medical_records")
    assert found.count() == visits.count() == found.select("visit_token").distinct().count()
    assert found.where("birth_year < 1936 or diagnosis like '%;%'").isEmpty()
    patients = warehouse.accepted(spark, odd, "patients").select("patient_id", "dob", "gender", "state")
    expected = visits.join(patients, "patient_id", "left").select(
        F.year("admissions_date"), F.split("diagnosis", ";")[0], "medication",
        F.when(F.year("dob") < 1936, 1936).otherwise(F.year("dob")), "gender", "state")
    assert rows_of(found.drop("visit_token", "patient_token", "zip_region")) == rows_of(expected)


def test_no_file_has_tokens_beside_ids(spark, small, tmp_path):
    spark.conf.set("maskwell.output.dir", str(tmp_path))
    try:
        jobs.safe_harbor_visits(spark, small)
    finally:
        spark.conf.unset("maskwell.output.dir")
    for schema in {tuple(pq.read_schema(f).names) for f in tmp_path.rglob("*.parquet") if f.is_file()}:
        assert not ("patient_token" in schema and "patient_id" in schema)
