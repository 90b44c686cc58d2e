"""Scores and grades on three small tables shaped like a clinic's exports.
The rows are made up for the test."""

from __future__ import annotations

import pytest
from maskwell.operators import detect, scoring
from maskwell.operators.detect import Table

PATIENTS = ("patient_id long, first_name string, last_name string, ssn string, dob string, "
            "gender string, address string, city string, state string, zip string, phone string")
VISITS = "patient_id long, admissions_date string, diagnosis string, medication string, pcp string"
POLICIES = ("patient_id long, provider string, member_id string, group_number string, "
            "policy_effective_date string")


@pytest.fixture(scope="module")
def tables(spark):
    p = [(i, "Ada", "Ito", f"{100 + i}-12-{1000 + i}", f"19{50 + i}-01-0{1 + i % 9}", "Female",
          f"{i} Main Street", "Provo", "UT", f"{84600 + i}", f"(801) 555-{1000 + i}")
         for i in range(1, 9)]
    v = [(i, f"2024-0{1 + i % 9}-1{i % 9}", "Asthma", "Iron", "Dr. Ana Roy") for i in range(1, 9)]
    q = [(i, "Acme Health", f"MEM{100000 + i}", f"GRP{1000 + i}", f"2021-0{1 + i % 9}-01")
         for i in range(1, 9)]
    return [Table("patients", spark.createDataFrame(p, PATIENTS), ("patient_id",)),
            Table("medical_records", spark.createDataFrame(v, VISITS), ("patient_id",)),
            Table("insurance", spark.createDataFrame(q, POLICIES), ("patient_id",))]


def test_before_and_after(tables):
    prof = detect.profile(tables)
    got = {(r["table_name"], r["mode"]): (r["before_score"], r["before_grade"], r["after_score"],
                                           r["after_grade"], r["delta"])
           for r in scoring.score_deltas(prof, ("generalize", "full")).collect()}
    assert got == {
        ("patients", "generalize"): (35, "F", 82, "B", 47),
        ("patients", "full"): (35, "F", 100, "A", 65),
        ("medical_records", "generalize"): (80, "B", 94, "A", 14),
        ("medical_records", "full"): (80, "B", 100, "A", 20),
        ("insurance", "generalize"): (70, "C", 94, "A", 24),
        ("insurance", "full"): (70, "C", 100, "A", 30),
    }
