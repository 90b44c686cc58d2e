"""Published tables move to the files of a new run."""

from __future__ import annotations

import pytest

from maskwell.plans import warehouse


def test_table_shows_the_last_run(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS publishing_test")
    name = "publishing_test.t"
    try:
        for run, df in enumerate((spark.range(3), spark.range(5), spark.range(2).selectExpr("id", "'x' AS more"))):
            warehouse._save(df, name, str(tmp_path / f"it's run {run}"))
            assert sorted(map(tuple, spark.table(name).collect())) == sorted(map(tuple, df.collect()))
        assert spark.read.parquet(str(tmp_path / "it's run 0")).count() == 3
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql("DROP DATABASE publishing_test")


def test_managed_tables_are_not_replaced(spark, tmp_path):
    spark.range(1).write.saveAsTable("publishing_managed")
    try:
        with pytest.raises(ValueError):
            warehouse._save(spark.range(2), "publishing_managed", str(tmp_path / "new"))
    finally:
        spark.sql("DROP TABLE publishing_managed")
