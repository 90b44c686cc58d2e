"""Key and integrity queries against their reference SQL run on DuckDB."""

from __future__ import annotations

import pytest

from maskwell.plans import warehouse

from helpers import duck, rows_of, sorted_rows

CASES = [
    (warehouse.surrogate_record_ids, warehouse.SURROGATE_RECORD_IDS_SQL),
    (warehouse.surrogate_insurance_ids, warehouse.SURROGATE_INSURANCE_IDS_SQL),
    (warehouse.pk_violations_patients, warehouse.PATIENT_KEY_VIOLATIONS_SQL),
    (warehouse.pk_violations_intake_forms, warehouse.INTAKE_FORM_KEY_VIOLATIONS_SQL),
    (warehouse.fk_orphans_medical_records, warehouse.VISIT_ORPHANS_SQL),
    (warehouse.fk_orphans_insurance, warehouse.POLICY_ORPHANS_SQL),
    (warehouse.fk_orphans_intake_forms, warehouse.INTAKE_FORM_ORPHANS_SQL),
    (warehouse.short_token_collisions, warehouse.SHORT_TOKEN_COLLISIONS_SQL),
]
TABLES = ("patients", "medical_records", "insurance", "intake_forms")


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    expected = sorted_rows(duck(folder, TABLES).execute(sql).fetchall())
    assert rows_of(query(spark, folder)) == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_preview_in_key_order(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = duck(folder, TABLES).execute(warehouse.PATIENT_PREVIEW_SQL).fetchall()
    assert [tuple(r) for r in warehouse.preview_patients(spark, folder).collect()] == expected


def test_odd_tables_have_violations(spark, odd):
    # The odd tables repeat keys, so the checks must find something there.
    assert warehouse.pk_violations_patients(spark, odd).count() > 0
    assert warehouse.fk_orphans_medical_records(spark, odd).count() > 0


def test_serial_keys_on_clustered_keys(spark):
    # Unique keys in a dense cluster far from a few sparse ones, cut into many
    # small ranges: ids must still be the exact rank, and ranges stay balanced.
    from pyspark.sql import functions as F

    from maskwell.operators import integrity

    df = (spark.range(0, 20000).select((F.col("id") + F.lit(10**12)).alias("k"))
          .union(spark.range(0, 300).select((F.col("id") * 1000 - 5).alias("k"))))
    out = integrity.surrogate_keys(df, "k", "rid", ranges=20)
    ranked = sorted((r["k"], r["rid"]) for r in out.collect())
    assert [rid for _, rid in ranked] == list(range(1, len(ranked) + 1))
    sizes = [r["count"] for r in integrity.key_ranges(df, "k", 20).groupBy("__range").count().collect()]
    assert max(sizes) < 3 * (len(ranked) / 20)
