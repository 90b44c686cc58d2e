"""Keys and integrity: serial keys in load order, primary-key and foreign-key
violations, and declared length and date rules.

These are the table constraints of a relational schema restated as Spark
jobs, each returning its violations as a DataFrame.

Serial keys.  ``rank of the order key`` must be gap-free without funnelling
the table through one task (an unpartitioned window), and without trusting
the keys to be evenly spread.  Range boundaries are cut once from approximate
quantiles of the key (so every range holds about the same number of rows,
however the keys cluster), each row's range is found by binary search over
those boundaries (a deterministic function of the key, so every use of the
ranges agrees), each range is counted (partial aggregation, one small row per
range), a prefix sum over the counts gives each range its offset (the offset
table is bounded by ``max_ranges`` and broadcast), and a ``row_number`` within
each range finishes the rank.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskwell.functions.dates import is_bad_date
from maskwell.functions.text import rstrip_spaces
from maskwell.session import written


def key_ranges(df: DataFrame, order_key: str, ranges: int) -> DataFrame:
    """Add ``__range``: the index of the quantile range that holds the key."""
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(df.approxQuantile(order_key, probs, 1 / (4 * ranges))))
    if not cuts:  # no rows
        return df.withColumn("__range", F.lit(0).cast("long"))
    splits = [-math.inf, *cuts, math.inf]
    keyed = df.withColumn("__key", F.col(order_key).cast("double"))
    return (Bucketizer(splits=splits, inputCol="__key", outputCol="__bucket").transform(keyed)
            .withColumn("__range", F.col("__bucket").cast("long")).drop("__key", "__bucket"))


def surrogate_keys(df: DataFrame, order_key: str, id_name: str, ranges: int | None = None) -> DataFrame:
    """Add ``id_name``: the 1-based rank of a unique, non-null ``order_key``.

    Each of ``ranges`` key ranges (default: the session's shuffle partitions, 2 at least) is
    numbered by itself; their counts, one row for each, are broadcast."""
    ranges = ranges or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keyed = key_ranges(df, order_key, ranges)
    counts = keyed.groupBy("__range").agg(F.count("*").alias("__n"))
    offsets = counts.select(
        "__range",
        F.coalesce(F.sum("__n").over(Window.orderBy("__range")
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    w = Window.partitionBy("__range").orderBy(order_key)
    return (keyed.join(F.broadcast(offsets), "__range")
            .withColumn(id_name, (F.col("__offset") + F.row_number().over(w)).cast("long"))
            .drop("__range", "__offset"))


def pk_violations(df: DataFrame, key: str) -> DataFrame:
    """Keys that are null or occur on more than one row: ``key, n_rows,
    n_versions`` where ``n_versions`` counts distinct whole rows (nulls equal).

    Equal rows are counted first, on every partition and then by their whole content, so a key
    held by a third of the table brings one row for each version to the task of its key."""
    versions = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("__n"))
    return (versions.groupBy(key).agg(F.sum("__n").cast("long").alias("n_rows"),
                                      F.count("*").cast("long").alias("n_versions"))
            .where(F.col(key).isNull() | (F.col("n_rows") > 1)))


def lookup_join(child: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join of ``child`` to ``lookup`` (one row per non-null ``key``).

    Rows whose key is null can match nothing, and in a hash join they would
    all meet in one task; they skip the join and get null lookup columns.
    Where ``lookup`` is read from files, adaptive execution splits a hot key."""
    extra = [f for f in lookup.schema.fields if f.name != key]
    matched = child.where(F.col(key).isNotNull()).join(lookup, key, "left")
    unmatched = child.where(F.col(key).isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return matched.unionByName(unmatched)


def fk_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` matches no ``pk`` of the parent.

    The parent's distinct keys are written first, so that adaptive execution can
    split a hot child key."""
    keys = written(parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct(), "parent_keys")
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def too_long(col: Column, max_length: int) -> Column:
    """True when a value is longer than ``max_length`` characters beyond
    trailing spaces (trailing spaces past the limit are forgiven)."""
    return F.char_length(rstrip_spaces(col)) > max_length


def fit_length(col: Column, max_length: int) -> Column:
    """The value cut to ``max_length`` when only trailing spaces exceed it."""
    return F.when(F.char_length(col) > max_length, F.substring(col, 1, max_length)).otherwise(col)


def domain_violations(df: DataFrame, table_name: str, lengths: Mapping[str, int],
                      dates: Sequence[str]) -> DataFrame:
    """Counts of length and date violations per declared column, in one pass:
    ``table_name, column_name, check, max_length, n_checked, n_violations``."""
    aggs, items = [], []
    for i, (c, n) in enumerate(lengths.items()):
        aggs += [F.count(c).alias(f"l{i}_n"), F.count_if(too_long(F.col(c), n)).alias(f"l{i}_v")]
        items.append(F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("check"),
                              F.lit(n).alias("max_length"), F.col(f"l{i}_n").alias("n_checked"),
                              F.col(f"l{i}_v").cast("long").alias("n_violations")))
    for i, c in enumerate(dates):
        aggs += [F.count(c).alias(f"d{i}_n"), F.count_if(is_bad_date(F.col(c))).alias(f"d{i}_v")]
        items.append(F.struct(F.lit(c).alias("column_name"), F.lit("date").alias("check"),
                              F.lit(None).cast("int").alias("max_length"),
                              F.col(f"d{i}_n").alias("n_checked"),
                              F.col(f"d{i}_v").cast("long").alias("n_violations")))
    return df.agg(*aggs).select(F.lit(table_name).alias("table_name"), F.inline(F.array(*items)))
