"""The corpus pipeline: every stage on the documents that the one before kept."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
from maskwell.llm.common import stored


def test_stages(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs, counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for i, (name, stage) in enumerate(pipeline.STAGES):
        docs = stored(stage(spark, docs, folder), "test")
        counts.append(docs.count())
        if i < len(pipeline.STAGES) - 1:
            assert docs.columns == pipeline.COLUMNS, name
    rules, quality, distinct, mixed, encoded = counts
    assert 1000 > rules > quality > distinct > 500 and encoded == mixed


def test_near_duplicates_with_null_and_repeated_ids(spark):
    """Of every group one document stays, whatever the ids; made-up texts."""
    draw = random.Random(3)
    text = {c: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80)) for c in "pqrstu"}
    rows = [(None, "p"), (None, "q"), (None, "r"), (5, "s"), (5, "t"), (6, "u"), (7, "u"), (None, "u"), (5, "s"), (None, "p")]
    docs = spark.createDataFrame([(i, text[c], "en", "web", 1, 1) for i, c in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, copy int")
    kept = pipeline.drop_near_duplicates(spark, docs, "").collect()
    names = {t: c for c, t in text.items()}
    assert sorted(((r["doc_id"], names[r["text"]]) for r in kept), key=str) == [
        (5, "s"), (5, "t"), (6, "u"), (None, "p"), (None, "q"), (None, "r")]
    mixed = pipeline.mix_sources(spark, docs, "")
    assert {r["text"] for r in mixed.collect()} == set(text.values())


def test_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        docs = stored(stage(spark, docs, f"{data_dir}/sf0.001"), "test")
    assert docs.count() == 0
