"""Mix sources to target weights by Sainte-Lague apportionment.

Each source gets a target number of words from its weight.  Texts are dealt into shards,
and in each shard equal blocks of words go one by one to the source with the highest
quotient ``target / (2 x blocks so far + 1)``, which gives every source a whole number of
blocks.  A source then takes its documents in a seeded order, whole passes first, until
its blocks are full.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskwell.llm.common import no_null, stored, word_count

BLOCK = 256  # words to a block
SHARD = 1 << 21  # words to a shard, about
LEAST = 64 * BLOCK  # words that a source has in a shard at least, unless it has no more


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Divide ``share`` times all words by weight; no source gets more than ``most`` times its
    size, and what it can't take goes to the others by weight."""
    left, out = share * sum(sizes), [0.0] * len(sizes)
    open_ = sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i])
    weight = sum(weights)
    for i in open_:  # those that fill up first come first
        out[i] = min(most * sizes[i], left * weights[i] / weight)
        left, weight = left - out[i], weight - weights[i]
    return out


def apportion(votes: Sequence[float], seats: int) -> list[int]:
    """Give each seat to the highest quotient ``votes / (2 x seats so far + 1)``."""
    won = [0] * len(votes)
    heap = [(-v, i) for i, v in enumerate(votes) if v > 0]
    heapq.heapify(heap)
    for _ in range(seats if heap else 0):
        _, i = heap[0]
        won[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * won[i] + 1), i))
    return won


def _quotas(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("number")
    shard["blocks"] = apportion(shard["wanted"].tolist(), round(shard["wanted"].sum() / BLOCK))
    return shard[["number", "shard", "words", "blocks"]]


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 42, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key, size, source_size, target, taken`` for every row: words of the text and of its
    source, the source's target, and the words that the mix takes, repeats counted.

    Sources in code point order, null last, have the given weights in turn.  Texts without
    words (null, empty) take nothing.  Repeated rows count each.  An empty table gives an
    empty result.  One row for each source, never the documents, meets on the driver."""
    spark = docs.sparkSession
    sized = stored(docs.select(F.col(key).alias("id"), F.col(source).cast("string").alias("source"),
                               word_count(no_null(text)).alias("size")), "mix_sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size")).collect(),
                     key=lambda r: (r[0] is None, (r[0] or "").encode("utf-8", "surrogatepass")))
    sizes = [r[1] for r in sources]
    goal = targets(sizes, [float(weights[i % len(weights)]) for i in range(len(sizes))], share, most)
    shards = max(1, math.ceil(sum(sizes) / SHARD))
    plan = spark.createDataFrame(
        [(i, name, n, t, max(1, min(shards, n // LEAST))) for i, ((name, n), t) in enumerate(zip(sources, goal))],
        "number int, name string, source_size long, target double, spread int")
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
    result = [F.col("id").alias(key), "size", "source_size", "target"]

    # A large source lies in all shards, a small one in few, so that rounding to blocks stays small.
    order = F.xxhash64("id", F.lit(seed))
    filled = rows.where("size > 0").withColumn("order", order).withColumn(
        "shard", F.pmod(F.xxhash64("number", F.lit(seed)) + F.pmod(order, F.col("spread")), F.lit(shards)))
    portions = (filled.groupBy("number", "shard").agg(
        F.sum("size").alias("words"), F.first(F.col("target") / F.col("source_size")).alias("rate"))
        .withColumn("wanted", F.col("words") * F.col("rate")))
    quotas = stored(portions.groupBy("shard").applyInPandas(
        _quotas, "number int, shard long, words long, blocks long"), "mix_quotas")

    place = Window.partitionBy("number", "shard").orderBy("order", "id", "size")
    end = F.sum("size").over(place.rowsBetween(Window.unboundedPreceding, 0))
    wanted = F.least(F.col("blocks") * BLOCK, F.floor(F.col("words") * most))
    rest = F.pmod(wanted, F.col("words"))
    taken = (F.floor(wanted / F.col("words")) * F.col("size")
             + F.greatest(F.lit(0), F.least(F.col("end"), rest) - F.col("end") + F.col("size")))
    return (filled.withColumn("end", end).join(quotas, ["number", "shard"])
            .select(*result, taken.cast("long").alias("taken"))
            .unionByName(rows.where("size = 0").select(*result, F.lit(0).cast("long").alias("taken"))))
