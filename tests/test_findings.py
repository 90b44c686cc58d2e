"""Findings, clean columns, categories and actions of one small table, with expected values written out.

The identifiers are made up for the test."""

from __future__ import annotations

import pytest

from maskwell.operators import detect, report

from helpers import rows_of


@pytest.fixture(scope="module")
def table(spark):
    rows = [(1, "02134", "a@example.org", "fine", "Boston", None), (2, "02135-1234", "b@example.org", None, "Salem", None),
            (3, "n/k", "none", "well", None, None)]
    return detect.Table("t", spark.createDataFrame(
        rows, "patient_id long, zip string, contact string, note string, city string, photo string"), ("patient_id",))


@pytest.fixture(scope="module")
def profile(table):
    return detect.profile([table]).persist()


def test_findings(profile):
    assert rows_of(detect.flagged_findings(profile)) == [
        ("t", "city", "Geographic", "keyword", "Medium"), ("t", "contact", "Email", "regex", "Medium"),
        ("t", "patient_id", "Unique ID", "keyword", "Medium"), ("t", "photo", "Photo", "keyword", "Medium"),
        ("t", "zip", "Geographic, ZIP", "keyword, regex", "High")]
    assert rows_of(detect.clean_columns(profile)) == [("t", "note", 4)]


def test_categories(profile):
    assert rows_of(detect.categories_found(profile)) == [
        ("t", "Email", 1), ("t", "Geographic", 2), ("t", "Photo", 1), ("t", "Unique ID", 1), ("t", "ZIP", 1)]


def test_values_only(table):
    rows = detect.profile([table], values_only=True).where("flagged")
    assert rows_of(detect.flagged_findings(rows)) == [
        ("t", "contact", "Email", "regex", "Medium"), ("t", "zip", "ZIP", "regex", "Medium")]


def test_actions_of_full_mode(profile):
    rows = report.full_actions(profile).select("column_name", "applied_rule", "changed")
    assert rows_of(rows) == [("city", "redact", True), ("contact", "unchanged", False), ("patient_id", "full_token", True),
                             ("photo", "unchanged", False), ("zip", "zip_prefix", True)]
