"""Typed loads, analytics views and analyst queries against their reference
SQL run on DuckDB, over the small and the odd tables."""

from __future__ import annotations

import pytest

from maskwell.plans import warehouse

from helpers import duck, rows_of, sorted_rows

CASES = [
    (warehouse.load_patients_typed, warehouse.ACCEPTED_PATIENTS_SQL),
    (warehouse.load_medical_records_typed, warehouse.ACCEPTED_VISITS_SQL),
    (warehouse.load_insurance_typed, warehouse.ACCEPTED_POLICIES_SQL),
    (warehouse.analytics_patients, warehouse.ANALYTICS_PATIENTS_SQL),
    (warehouse.analytics_medical_records, warehouse.ANALYTICS_VISITS_SQL),
    (warehouse.analytics_insurance, warehouse.ANALYTICS_POLICIES_SQL),
    (warehouse.analyst_visits_by_period, warehouse.VISITS_BY_PERIOD_SQL),
    (warehouse.analyst_patients_by_state_year, warehouse.PATIENTS_BY_STATE_YEAR_SQL),
    (warehouse.domain_violations, warehouse.DOMAIN_VIOLATIONS_SQL),
    (warehouse.exposure_check, warehouse.EXPOSURE_SQL),
    (warehouse.token_join_integrity, warehouse.TOKEN_JOIN_SQL),
]
TABLES = ("patients", "medical_records", "insurance")


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    expected = sorted_rows(duck(folder, TABLES).execute(sql).fetchall())
    assert rows_of(query(spark, folder)) == expected


def test_publish_twice_matches_views(spark, small):
    for _ in range(2):
        counts = {r["table_name"]: r["n_rows"]
                  for r in warehouse.publish_analytics_layer(spark, small).collect()}
    for name, view in (("analytics_patients", warehouse.analytics_patients),
                       ("analytics_medical_records", warehouse.analytics_medical_records),
                       ("analytics_insurance", warehouse.analytics_insurance)):
        published = spark.table(f"{warehouse.ANALYTICS_NAMESPACE}.{name}")
        assert rows_of(published) == rows_of(view(spark, small))
        assert counts[name] == published.count()
    typed = spark.table(f"{warehouse.TYPED_NAMESPACE}.patients")
    assert rows_of(typed) == rows_of(warehouse.load_patients_typed(spark, small))
