"""Report tables: the compliance report's sections follow the profile, the
summary and the scores of each table and mode."""

from __future__ import annotations

import pytest

from maskwell.plans import detection


@pytest.fixture(scope="module")
def parts(spark, small):
    report = detection.compliance_report(spark, small).collect()
    prof = detection.column_profile(spark, small).collect()
    summary = {r["table_name"]: r for r in detection.dataset_summary(spark, small).collect()}
    deltas = {(r["table_name"], r["mode"]): r for r in detection.score_deltas(spark, small).collect()}
    return report, prof, summary, deltas


def test_sections_per_table_and_mode(parts):
    report, prof, summary, deltas = parts
    tables = {r["table_name"] for r in report}
    assert tables == {"patients", "medical_records", "insurance", "intake_forms"}
    for t in tables:
        flagged = {p["column_name"] for p in prof if p["table_name"] == t and p["flagged"]}
        clean = {p["column_name"] for p in prof if p["table_name"] == t and not p["flagged"]}
        for mode in ("audit", "generalize", "full"):
            rows = [r for r in report if r["table_name"] == t and r["mode"] == mode]
            def items(s, rows=rows):
                return {r["item"]: r["value"] for r in rows if r["section"] == s}
            assert items("summary") == {"rows": str(summary[t]["n_rows"]),
                                        "columns": str(summary[t]["n_columns"]),
                                        "flagged": str(summary[t]["n_flagged"])}
            assert set(items("finding")) == flagged
            assert set(items("action")) == flagged
            assert items("clean") == {c: "" for c in clean}
            assert len(items("disclaimer")) == 1
            score = items("score")
            if mode == "audit":
                assert set(score) == {"before_score", "before_grade"}
            else:
                d = deltas[(t, mode)]
                assert score["after_score"] == str(d["after_score"])
                assert score["delta"] == f"{d['delta']:+d}"


def _first_rule(types, confidence, name, mode):
    """The first matching row of the rule table, as (order, rule)."""
    low = name.lower()
    ids = {"Unique ID", "Health Plan ID", "Medical Record #", "Account Number"}
    if "SSN" in types:
        return 1, "mask_ssn"
    if "Phone/Fax" in types:
        return 2, "mask_phone"
    if "Date" in types:
        return 3, "date_to_year"
    if "Name" in types:
        return 4, "name_initial" if mode == "generalize" else "redact"
    if "ZIP" in types:
        return 5, "zip_prefix"
    if "Geographic" in types:
        if mode == "full" or "addr" in low or "street" in low:
            return 6, "redact"
        keep = any(w in low for w in ("city", "town", "municipality"))
        return 6, "keep" if keep else "redact"
    if ids & set(types):
        return 7, "short_token" if mode == "generalize" else "full_token"
    if confidence == "High":
        return 8, "unchanged" if mode == "generalize" else "redact"
    return 9, "unchanged"


def test_policy_is_first_matching_rule(spark, odd):
    prof = detection.column_profile(spark, odd).where("table_name != 'uploads'").collect()
    want = {(p["table_name"], p["column_name"], mode): _first_rule(p["phi_types"], p["confidence"],
                                                                   p["column_name"], mode)
            for p in prof if p["flagged"] for mode in ("generalize", "full")}
    got = {(r["table_name"], r["column_name"], r["mode"]): (r["rule_order"], r["rule"])
           for r in detection.deid_policy(spark, odd).collect()}
    assert got == want


def test_audit_and_summary_follow_profile(spark, odd):
    from maskwell.plans import deid

    prof = detection.column_profile(spark, odd).collect()
    summary = {r["table_name"]: r for r in detection.dataset_summary(spark, odd).collect()}
    for name in ("patients", "medical_records", "insurance", "intake_forms", "uploads"):
        cols = [p for p in prof if p["table_name"] == name]
        n_rows = spark.read.parquet(f"{odd}/{name}.parquet").count()
        s = summary[name]
        assert (s["n_rows"], s["n_columns"], s["n_flagged"]) == (
            n_rows, len(cols), sum(p["flagged"] for p in cols))
    audit = deid.audit_patients(spark, odd).collect()
    assert len(audit) == 1
    a = audit[0]
    cols = [p for p in prof if p["table_name"] == "patients"]
    high = sum(p["confidence"] == "High" for p in cols)
    medium = sum(p["confidence"] == "Medium" for p in cols)
    assert (a["table_name"], a["n_columns"], a["high_count"], a["medium_count"]) == (
        "patients", 11, high, medium)
    assert a["n_rows"] == summary["patients"]["n_rows"]
    assert a["deductions"] == 10 * high + 5 * medium
    assert a["score"] == max(0, 100 - a["deductions"])


def test_action_categories_follow_profile(spark, odd):
    prof = {(p["table_name"], p["column_name"]): list(p["phi_types"])
            for p in detection.column_profile(spark, odd).collect() if p["flagged"]}
    ids = {"Unique ID", "Health Plan ID", "Medical Record #", "Account Number"}
    for r in detection.column_actions_generalize(spark, odd).collect():
        types = prof[(r["table_name"], r["column_name"])]
        want = [c for c in ("SSN", "Phone/Fax", "Date", "Name", "ZIP", "Geographic") if c in types]
        want += ["ID"] if ids & set(types) else []
        assert list(r["treatments"]) == (want or ["generic"])
    for r in detection.column_actions_audit(spark, odd).collect():
        types = prof[(r["table_name"], r["column_name"])]
        first = [c for c in ("SSN", "Name", "Date", "Phone/Fax", "ZIP", "Geographic") if c in types]
        assert r["advice_for"] == (first[0] if first else "generic")
