"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A text's fingerprint takes each bit by majority over the hashes of its shingles, so similar
texts differ in few bits.  Texts link when their fingerprints differ in ``radius`` bits at
most.

To find the links, fingerprints that agree in two of ``radius + 2`` blocks of bits share a
bucket; any pair within the radius does so at least once.  Each bucket is searched with
BK-trees: a node's children are keyed by their distance to it, and a search follows only
edges whose distance is within the radius of its own.  A bucket with more than ``TREE``
fingerprints is cut into several trees.  Their number has no bound, so the trees go to the
tasks by shuffle, with the fingerprints that search them, and not by broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskwell.llm.common import no_null, stored
from maskwell.llm.components import components

TREE = 50_000  # fingerprints to a tree at most
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles; 0 without words."""
    words = text.lower().split()  # of bytes: lower-cases A-Z and splits at ASCII white space
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # a very long text takes no more memory than this
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED)
                              for i in range(at, min(n, at + (1 << 16)))), ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, fingerprint`` (as a signed long) of every row; null texts count as empty."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(key).alias("id"), no_null(text).cast("binary").alias("text"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _distance(values: np.ndarray, value) -> np.ndarray:
    return np.bitwise_count(values ^ value).astype(np.int64)


def link(values: np.ndarray, tree: int, radius: int) -> np.ndarray:
    """Group labels (indexes into ``values``) after searching a BK-tree of the first ``tree``
    distinct values for all of them.

    The tree is grown and searched at once: a node gets the values below it and the searches
    that reach it, and hands both on by distance."""
    labels = np.arange(len(values))
    stack = [(np.arange(tree), np.arange(len(values)))]
    while stack:
        below, searches = stack.pop()
        node, below = below[0], below[1:]
        far = _distance(values[searches], values[node])
        met = np.unique(labels[np.append(searches[far <= radius], node)])
        if len(met) > 1:
            labels[np.isin(labels, met)] = met[0]
        apart = _distance(values[below], values[node])
        for edge in np.unique(apart):
            if len(reach := searches[np.abs(far - edge) <= radius]):
                stack.append((below[apart == edge], reach))
    return labels


def _links(radius: int):
    """Spanning links of each bucket, from rows sorted by bucket and tree, the tree's own first."""
    def groups(batches):
        kept, held = None, []
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("bucket", "part")], 1)
            values, own = batch["fingerprint"].to_numpy().view(np.uint64), batch["own"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if held and (keys[a] != kept).any():
                    yield held
                    held = []
                kept = keys[a]
                held.append((values[a:b], own[a:b]))
        if held:
            yield held

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in groups(batches):
            if len(held) == 1 and len(held[0][0]) == 1:
                continue
            values, own = (np.concatenate(x) for x in zip(*held))
            labels = link(values, int(own.sum()), radius)
            if len(at := np.flatnonzero(labels != np.arange(len(values)))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[at].view(np.int64)), pa.array(values[labels[at]].view(np.int64))], ["a", "b"])
    return work


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect what lies within ``radius`` bits, from distinct fingerprints."""
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    mask = lambda i: (1 << edges[i + 1]) - (1 << edges[i])
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*[F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(signed(mask(i) | mask(j))).cast("long")),
                                F.lit(i * blocks + j)) for i, j in combinations(range(blocks), 2)])
    rows = distinct.select("fingerprint", F.explode(keys).alias("bucket"))
    large = (rows.groupBy("bucket").agg(F.ceil(F.count("*") / TREE).cast("int").alias("parts"))
             .where("parts > 1"))
    # A fingerprint is in one tree and searches that one and those after it.
    mine = F.pmod(F.xxhash64("fingerprint", F.lit(SEED)), F.coalesce("parts", F.lit(1)))
    placed = (rows.join(large, "bucket", "left").withColumn("mine", mine.cast("int"))
              .withColumn("part", F.explode(F.sequence("mine", F.coalesce("parts", F.lit(1)) - 1)))
              .select("bucket", "part", "fingerprint", (F.col("part") == F.col("mine")).alias("own")))
    return (placed.repartition("bucket", "part").sortWithinPartitions("bucket", "part", F.desc("own"), "fingerprint")
            .mapInArrow(_links(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key, fingerprint, component_id`` for every row: 16 hex digits, and the smallest key
    that can be reached over links.

    Equal fingerprints are searched once, so copies cost nothing.  Null and empty texts have
    the fingerprint zero and link like any other.  Null keys name no component unless it
    has no other."""
    prints = stored(fingerprints(docs, shingle, key, text), "simhash")
    first = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "simhash_distinct")
    groups = components(near_links(first, radius))
    linked = first.join(groups, F.col("fingerprint") == F.col("node"))
    names = linked.groupBy("component").agg(F.min("first").alias("name"))
    named = linked.select("fingerprint", "component").join(names, "component").select("fingerprint", "name")
    # Written first, so that the join can split a fingerprint that very many rows share.
    named = stored(first.join(named, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("name", "first").alias("component_id")), "simhash_groups")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
