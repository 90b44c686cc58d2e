"""Invented rows whose columns depend on each other as those of a real table do.

The columns are categories.  They are put in an order in which each is explained by at most
``PARENTS`` columns before it, chosen by mutual information.  A row is then drawn column by column,
from the frequencies of the values beside those already drawn, and never taken over as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskwell.session import written

PARENTS = 2


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each combination of values occurs: ``columns, n``."""
    return df.groupBy(*columns).agg(F.count("*").alias("n"))


def information(counts: DataFrame, columns: Sequence[str]) -> dict[frozenset[str], tuple[float, int]]:
    """``sum of n * ln(n)`` and the number of distinct combinations, for every set of up to
    ``PARENTS + 1`` columns.  One row for each set reaches the driver."""
    sets = [s for k in range(PARENTS + 2) for s in combinations(columns, k)]
    sizes = (counts.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in columns])
             .agg(F.sum("n").alias("size"), F.grouping_id().alias("without")))
    rows = sizes.groupBy("without").agg(F.sum(F.col("size") * F.log("size")), F.count("*")).collect()
    bit = {c: 1 << i for i, c in enumerate(reversed(columns))}
    return {frozenset(c for c in columns if not without & bit[c]): (total, distinct) for without, total, distinct in rows}


def explained(info: Mapping[frozenset[str], tuple[float, int]], column: str, parents: Sequence[str]) -> float:
    """How much better ``parents`` predict ``column`` than its own frequencies do, in units of
    log-likelihood, less what as many free parameters gain by chance."""
    own, above, both = (info[frozenset(s)] for s in ([column], parents, [column, *parents]))
    gain = both[0] - above[0] - own[0] + info[frozenset()][0]
    return round(gain - (both[1] - above[1] - own[1] + 1), 6)  # sums in another order differ in their last digits


def dependencies(info: Mapping[frozenset[str], tuple[float, int]], columns: Sequence[str]) -> list[tuple[str, tuple[str, ...]]]:
    """The columns in drawing order, each with the columns that it depends on.

    The best explained column comes next; where none is explained by those before it, the next
    one in the table starts anew."""
    order: list[tuple[str, tuple[str, ...]]] = []
    while len(order) < len(columns):
        placed = [c for c, _ in order]
        choices = [(explained(info, c, parents) if parents else 0.0, -len(parents), -i, c, parents)
                   for i, c in enumerate(columns) if c not in placed
                   for k in range(PARENTS + 1) for parents in combinations(placed, k)]
        order.append(max(choices)[3:])
    return order


def resembling_rows(df: DataFrame, columns: Sequence[str], seed: int, key: str = "synthetic_id") -> DataFrame:
    """As many invented rows as ``df`` has: ``key`` from 1 on, and ``columns``.

    Null is a value like any other.  Every value depends on the seed, the key and the frequencies
    alone, so reruns agree.  An empty table gives no rows.  The values that a column takes beside one
    combination of others form one array, which suits categories, not names or numbers."""
    spark = df.sparkSession
    counts = written(frequencies(df, columns), "value_frequencies")
    info = information(counts, columns)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = spark.range(1, total + 1).withColumnRenamed("id", key)
    if not total:
        return rows.select(key, *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in columns])
    for column, parents in dependencies(info, columns):
        up_to = F.sum("n").over(Window.partitionBy(*parents).orderBy(column))
        options = (counts.groupBy(*parents, column).agg(F.sum("n").alias("n")).withColumn("up_to", up_to)
                   .groupBy(*[F.col(p).alias(f"given_{p}") for p in parents])
                   .agg(F.array_sort(F.collect_list(F.struct("up_to", F.col(column).alias("value")))).alias("options")))
        if parents:
            # Written first, so that the join can split a combination that very many rows share.
            options = written(options, "value_options")
            same = [F.col(p).eqNullSafe(F.col(f"given_{p}")) for p in parents]
            rows = rows.join(options, same).drop(*[f"given_{p}" for p in parents])
        else:
            rows = rows.withColumn("options", options.scalar())
        drawn = F.pmod(F.xxhash64(F.lit(seed), F.lit(column), key), F.element_at("options", -1)["up_to"])
        rows = rows.withColumn("drawn", drawn).withColumn(
            column, F.filter("options", lambda o: o["up_to"] > F.col("drawn"))[0]["value"]).drop("options", "drawn")
    return rows.select(key, *columns)
