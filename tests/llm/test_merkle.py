"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from maskwell.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of some nodes and the siblings of each, level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        nodes, below = [hashed(*[nodes[i] for i in r]) for r in runs], [[x for i in r for x in below[i]] for r in runs]
    return nodes[0], paths


def expected(rows):
    """``(doc_id, leaf, subroot, root, siblings)`` for every row."""
    leaves = [(r[1], r[0], hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]])) for r in rows]
    groups = sorted({g for g, *_ in leaves}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((x[1:] for x in leaves if x[0] == g), key=lambda x: ((x[0] is not None, x[0] or 0), x[1])) for g in groups}
    built = {g: tree([h for _, h in t]) for g, t in trees.items()}
    root, above = tree([built[g][0] for g in groups])
    return sorted(((id_, h, built[g][0], root, hashed(*path, *above[i])) for i, g in enumerate(groups)
                   for (id_, h), path in zip(trees[g], built[g][1])), key=str)


@pytest.mark.parametrize("height", [1, 2, 4])
def test_equals_plain_trees(spark, height):
    """With low blocks, the roots of blocks are appended over several rounds."""
    sizes = {"en": 600, "de": 65, "é": 64, "z": 1, None: 9}
    rows = [(i * 5 + j, lang, None if i % 7 == 0 else f"text ß {i}", "x") for j, (lang, n) in enumerate(sizes.items())
            for i in range(n)] + [(None, "en", "no id", "x"), (3, "de", "again", "x"), (3, "de", "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, leaf string")
    got = merkle.manifest(docs, COLUMNS, carry=["text"], height=height).withColumn("proof", merkle.proof(F.col("path"))).withColumn(
        "folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got), key=str) == expected(rows)
    assert all(r["folded"] == r["root"] for r in got)


def test_other_rows_do_not_fold_to_the_root(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("a").alias("text"))
    wrong = merkle.manifest(docs, COLUMNS).where(merkle.fold(merkle.leaf(F.lit("b")), F.col("path")) == F.col("root"))
    assert wrong.count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert merkle.manifest(docs, COLUMNS).count() == 0
