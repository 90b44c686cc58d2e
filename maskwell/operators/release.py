"""Limits on what a published table tells about single people: ZIP areas with few residents,
tokens that can't be guessed, and the size of the groups that people hide in."""

from __future__ import annotations

import hmac
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.functions import rules
from maskwell.session import written

FEWEST_RESIDENTS = 20_000  # a ZIP region must have more
HIDDEN_REGION = "000"


def suppress_regions(people: DataFrame, populations: DataFrame, region: str = "zip_region",
                     fewest: int = FEWEST_RESIDENTS) -> DataFrame:
    """``people`` with ``000`` for each ZIP region that has ``fewest`` residents or less.

    ``populations`` has ``zip`` and ``population`` for each area; a region without an area has no
    residents.  A null region stays null.  Only the large regions are joined, at most one row for
    each prefix; they are written first, so that a region with very many people can be split."""
    large = (populations.groupBy(F.substring("zip", 1, rules.ZIP_KEEP).alias("__large"))
             .agg(F.sum("population").alias("n")).where(F.col("n") > fewest).select("__large"))
    shown = F.when(F.col(region).isNotNull(), F.coalesce("__large", F.lit(HIDDEN_REGION)))
    return (people.join(written(large, "large_regions"), F.col(region) == F.col("__large"), "left")
            .withColumn(region, shown).drop("__large"))


def secret_token(id_: Column, kind: str, secret: bytes) -> Column:
    """HMAC-SHA256 of an id as hex digits; null stays null.

    Nobody without ``secret`` can find the id by trying all numbers.  ``kind`` keeps the tokens of
    patients and visits with equal numbers apart.  The key travels inside a function and not as a
    literal, which query plans and event logs would show."""
    def work(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else hmac.digest(secret, f"{kind}:{x}".encode(), "sha256").hex())

    return F.pandas_udf(work, "string")(id_.cast("string"))


def class_sizes(members: DataFrame, people: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """How well the people of each table hide: ``table_name, n_people, n_classes, min_class_size,
    n_classes_below_k, n_people_below_k``.

    ``members`` has one row for each table and person (``table_name, patient_token``) and
    ``people`` the published values ``by`` of each person.  People who agree in all of them,
    nulls included, form a class."""
    classes = members.join(people, "patient_token").groupBy("table_name", *by).agg(F.count("*").alias("size"))
    small = F.col("size") < k
    return classes.groupBy("table_name").agg(
        F.sum("size").alias("n_people"), F.count("*").alias("n_classes"), F.min("size").alias("min_class_size"),
        F.count_if(small).alias("n_classes_below_k"),
        F.coalesce(F.sum(F.when(small, F.col("size"))), F.lit(0)).cast("long").alias("n_people_below_k"))
