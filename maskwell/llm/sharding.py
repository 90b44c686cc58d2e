"""Put records into weighted shards by rendezvous hashing.

Every shard draws a number from a hash of the record's key and the shard, scaled by
the shard's weight; the highest draw wins.  A further shard can only win records for
itself, so growing from n to n + 1 equal shards moves about one record in n + 1, and
no record between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskwell.llm.common import no_null

DRAW, SPREAD = 11, 12  # salts of the two independent hashes


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key.

    A shard gets records in proportion to its weight.  Null keys share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")

    def draw(weight: Column, shard: Column) -> Column:
        # 53 bits of the hash as a number strictly between 0 and 1
        unit = (F.shiftrightunsigned(F.xxhash64(key, shard, F.lit(DRAW)), 11) + 0.5) / float(2**53)
        return F.struct((-weight / F.log(unit)).alias("draw"), shard.alias("shard"))

    return F.array_max(F.transform(F.array(*map(F.lit, map(float, weights))), draw))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None,
                    key: str = "doc_id", text: str = "text", ranges: int = 1024) -> DataFrame:
    """``key, size, text_crc32, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8 for the key.  ``slot`` numbers the rows of a
    shard from 0 without gaps: each shard is cut into ``ranges`` parts by hash, the parts'
    counts give each part its first slot, and rows are numbered within their part, so no
    task holds a whole shard.  ``grown_shard`` is the shard under the weights ``grown``
    (default: one more shard of the last weight).

    A null text counts as empty.  Repeated keys go to one shard but, where their texts
    differ, to different parts of it.  An empty table gives an empty result."""
    grown = [*weights, weights[-1]] if grown is None else grown
    body = no_null(text)
    rows = (docs.select(F.col(key), (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
                        F.crc32(body.cast("binary")).alias("text_crc32"))
            .withColumn("shard", rendezvous(F.col(key), weights))
            .withColumn("part", F.pmod(F.xxhash64(key, "size", "text_crc32", F.lit(SPREAD)), F.lit(ranges))))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
             .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "part").orderBy(key, "text_crc32", "size")
    # ``first`` has at most shards x ranges rows
    return (rows.withColumn("nth", F.row_number().over(within) - 1)
            .join(F.broadcast(first), ["shard", "part"])
            .select(key, "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot"),
                    rendezvous(F.col(key), grown).alias("grown_shard")))
