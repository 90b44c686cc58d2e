"""Searches for how much published columns may tell: the least generalisation that hides everybody in a
group, and the smallest sets of columns that single people out.

Both walk through combinations level by level.  What holds for a combination holds for all that
are coarser, or have more columns, so these need no look."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.session import written

YEAR_BANDS = (1, 5, 10, 20, None)
REGION_LENGTHS = (3, 2, 1, None)



def levels() -> dict[str, list[Column]]:
    """The ways to publish each column, from the finest to nothing at all."""
    year, kept = F.col("birth_year"), lambda c: [F.col(c), F.lit(None).cast("string")]
    return {"birth_year": [(year - F.pmod(year, F.lit(w)) if w else F.lit(None)).cast("int") for w in YEAR_BANDS],
            "zip_region": [F.substring("zip_region", 1, n) if n else F.lit(None).cast("string") for n in REGION_LENGTHS],
            "gender": kept("gender"), "state": kept("state")}


def generalised(people: DataFrame, k: int = 5, withheld: float = 0.05) -> DataFrame:
    """``people`` with ``birth_year``, ``zip_region``, ``gender`` and ``state`` generalised alike for all,
    without those who still share them with fewer than ``k - 1`` others.

    Of the combinations of levels that withhold at most the share ``withheld`` and have no finer
    one that does, that with the most groups is used, on ties the one that is finer in the first
    column that differs.  Without any there are no rows.

    People are counted once by their finest values.  A coarser level only merges groups and so
    withholds nobody else: combinations are tried from fine to coarse, those of equal total level
    together, and none that is coarser than an allowed one."""
    ways = levels()
    counts = written(people.groupBy(*ways).agg(F.count("*").alias("n")), "people_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    every, allowed = list(product(*[range(len(w)) for w in ways.values()])), {}
    for height in range(sum(len(w) - 1 for w in ways.values()) + 1):
        tried = [c for c in every if sum(c) == height and not any(all(a <= b for a, b in zip(x, c)) for x in allowed)]
        if not tried or not total:
            break
        made = F.array(*[F.struct(F.lit(i).alias("way"), *[w[level].alias(name) for (name, w), level in zip(ways.items(), c)])
                         for i, c in enumerate(tried)])
        groups = counts.select("n", F.inline(made)).groupBy("way", *ways).agg(F.sum("n").alias("n"))
        shown = groups.where(F.col("n") >= k).groupBy("way").agg(F.count("*"), F.sum("n")).collect()
        allowed |= {tried[way]: n_groups for way, n_groups, n in shown if total - n <= withheld * total}
    if not allowed:
        return people.limit(0)
    best = min(allowed, key=lambda c: (-allowed[c], c))
    chosen = {name: w[level] for (name, w), level in zip(ways.items(), best)}
    large = written(counts.select("n", *[c.alias(f"__{name}") for name, c in chosen.items()]).groupBy(*[f"__{n}" for n in chosen])
                    .agg(F.sum("n").alias("__n")).where(F.col("__n") >= k), "people_groups")
    same = [F.col(name).eqNullSafe(F.col(f"__{name}")) for name in chosen]
    return people.withColumns(chosen).join(large, same, "left_semi")


def identifying_sets(people: DataFrame, columns: Sequence[str], share: float = 0.05) -> DataFrame:
    """The smallest sets of ``columns`` that single out at least ``share`` of all people: ``column_set,
    n_columns, n_singled_out, share``.

    Somebody is singled out if nobody else agrees in all columns of the set; null equals null.
    Larger sets single out everybody whom a smaller one does, so sets are tried by size and none
    that contains an identifying one.  Nor are sets whose columns have fewer combinations of values
    than people would have to be singled out.  All sets of one size are counted in one pass."""
    people = written(people.select(*columns), "published_columns")
    total, found, values = people.count(), [], {}
    for size in range(1, len(columns) + 1 if total else 0):
        tried = [s for s in combinations(columns, size) if not any(set(x[0]) <= set(s) for x in found)
                 and prod(values.get(c, total) for c in s) >= share * total]
        if not tried:
            continue
        made = F.array(*[F.struct(F.lit(i).alias("set"), *[
            (F.col(c) if c in s else F.lit(None)).cast("string").alias(c) for c in columns]) for i, s in enumerate(tried)])
        groups = people.select(F.inline(made)).groupBy("set", *columns).agg(F.count("*").alias("n"))
        rows = groups.groupBy("set").agg(F.count("*"), F.count_if(F.col("n") == 1)).collect()
        if size == 1:
            values = {tried[i][0]: n for i, n, _ in rows}
        found += [(tried[i], alone) for i, _, alone in rows if alone >= share * total and alone]
    return people.sparkSession.createDataFrame(
        [(", ".join(s), len(s), alone, alone / total) for s, alone in found],
        "column_set string, n_columns int, n_singled_out long, share double")
