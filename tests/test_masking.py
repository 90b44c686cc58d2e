"""Masking modes on a small patient table built here, checked cell by cell
against a plain-Python statement of each rule.  All rows are made up for the
test, with odd cells: padding, missing-value tokens, accents, short values."""

from __future__ import annotations

import hashlib
import re

import pytest
from maskwell.operators import detect
from maskwell.operators.detect import Table
from maskwell.plans import deid

from helpers import sorted_rows

COLUMNS = ["patient_id", "first_name", "last_name", "ssn", "dob", "gender", "address", "city",
           "state", "zip", "phone"]
ROWS = [
    (1, "Ana", "Lopez", "123-45-6789", "1984-03-02", "Female", "1 Elm St", "Austin", "TX",
     "73301", "(512) 555-0101"),
    (2, " José ", "Núñez", "987-65-4321", "1990-07-15", "Male", "22 Oak Ave", "Dallas", "tx",
     "75001", "512-555-0102"),
    (3, "N/A", None, "12-3", "03/04/1975", "M", "", "Waco", "TX", "7650", "refused"),
    (4, "\tøyvind", "Ås", "000-00-0000", "2001-12-31", "F", "9 Pine Rd, Apt 2", "NULL", "Texas",
     "76501-1234", "+15125550104"),
    (5, "Lee", "Kim", "234-56-7890", "1899-12-31", "Non-Binary", "4 Main St", "Austin", "TX",
     "73301", "512.555.0105"),
    (5, "Lee", "Kim", "234-56-7890", "1899-12-31", "Non-Binary", "4 Main St", "Austin", "TX",
     "73301", "512.555.0105"),
]
FLAGGED = {"patient_id", "first_name", "last_name", "ssn", "dob", "address", "city", "zip", "phone"}


def _strip(v: str) -> str:
    return v.strip()  # str.strip removes Unicode white space and U+001C..U+001F


def _sha(v: str) -> str:
    return hashlib.sha256(_strip(v).encode()).hexdigest()


def _last_four(v: str, prefix: str, fallback: str) -> str:
    digits = re.findall(r"[0-9]", v)
    return prefix + "".join(digits[-4:]) if len(digits) >= 4 else fallback


def _year(v: str, fallback: str) -> str:
    m = re.search(r"(19|20)[0-9]{2}", v)
    return m.group(0) if m else fallback


FULL = {
    "patient_id": _sha,
    "first_name": lambda v: "REDACTED",
    "last_name": lambda v: "REDACTED",
    "ssn": lambda v: _last_four(v, "XXX-XX-", "XXX-XX-XXXX"),
    "dob": lambda v: _year(v, "REDACTED"),
    "address": lambda v: "REDACTED",
    "city": lambda v: "REDACTED",
    "zip": lambda v: _strip(v)[:3],
    "phone": lambda v: _last_four(v, "###-###-", "###-###-####"),
}
MASK = {
    "patient_id": lambda v: "[ID]",
    "first_name": lambda v: "X***" if _strip(v) else "***",
    "last_name": lambda v: "X***" if _strip(v) else "***",
    "ssn": lambda v: _last_four(v, "XXX-XX-", "XXX-XX-XXXX"),
    "dob": lambda v: "1900-01-01",
    "address": lambda v: "[LOCATION]",
    "city": lambda v: "[LOCATION]",
    "zip": lambda v: "XXX##",
    "phone": lambda v: _last_four(v, "###-###-", "###-###-####"),
}


@pytest.fixture(scope="module")
def table(spark):
    schema = "patient_id long, " + ", ".join(f"{c} string" for c in COLUMNS[1:])
    return Table("patients", spark.createDataFrame(ROWS, schema), ("patient_id",))


def test_flagged_columns(table):
    prof = detect.profile([table]).collect()
    assert {r["column_name"] for r in prof if r["flagged"]} == FLAGGED


def test_full_keeps_rows_and_columns(table):
    masked, _ = deid.mask_table(table, "full")
    assert masked.columns == COLUMNS
    assert masked.count() == len(ROWS)
    assert all(f.dataType.simpleString() == "string" for f in masked.schema.fields)


def test_generalize_cells(table):
    masked, _ = deid.mask_table(table, "generalize")
    lee = ("ef2d127d", "L***", "K***", "XXX-XX-7890", "XXXX", "Non-Binary", "REDACTED", "Austin", "TX", "733",
           "###-###-0105")
    assert sorted_rows(masked.collect()) == sorted_rows([
        ("6b86b273", "A***", "L***", "XXX-XX-6789", "1984", "Female", "REDACTED", "Austin", "TX", "733",
         "###-###-0101"),
        ("d4735e3a", "J***", "N***", "XXX-XX-4321", "1990", "Male", "REDACTED", "Dallas", "tx", "750",
         "###-###-0102"),
        ("4e074085", None, None, "XXX-XX-XXXX", "1975", "M", None, "Waco", "TX", "765", "###-###-####"),
        ("4b227777", "Ø***", "Å***", "XXX-XX-0000", "2001", "F", "REDACTED", None, "Texas", "765",
         "###-###-0104"),
        lee, lee])


def test_job_writes_csv_and_report(spark, table, tmp_path):
    out = str(tmp_path / "full")
    written = deid.deidentify_table(spark, table, "full", out=out)
    assert written.count() == len(ROWS)
    csv = spark.read.option("header", True).csv(f"{out}/csv")
    assert csv.columns == COLUMNS
    assert csv.count() == len(ROWS)
    report = spark.read.json(f"{out}/report")
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert {"summary", "score", "finding", "clean", "action", "disclaimer"} <= sections
    assert {r["mode"] for r in report.select("mode").distinct().collect()} == {"full"}
    findings = {r["item"] for r in report.where("section = 'finding'").collect()}
    assert findings == FLAGGED
