"""Byte-level tokens against the tokenizer library, and decoding."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from maskwell.llm import byte_pairs, jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARACTERS = [*"'strevldm S? 1\n\t", "  ", "é", "日", "　", "\x1c", "\0", "🙂", "Ᲊ"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def words(rank_file):
    return byte_pairs.Vocabulary(rank_file)


@pytest.fixture(scope="module")
def library(words):
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})


def drawn(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices(CHARACTERS, k=draw.choice([0, 1, 2, 3, 9, 80, 400]))) for _ in range(n)]


def test_equals_library(words, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 500)
    known = byte_pairs.Known(words)
    for seed in range(40):
        texts = drawn(seed, 25)
        assert [ids.tolist() for ids in byte_pairs.encode_texts(texts, known)] == library.encode_ordinary_batch(texts)


def test_documents(spark, rank_file, library):
    """Null, empty, repeated and very long texts, and slices too long to be merged with others."""
    texts = [None, "", *drawn(0, 60), "it's " * 300_000, "abcdefg" * 20_000, "same", "same"]
    docs = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = byte_pairs.decode(byte_pairs.encode(docs, rank_file), rank_file).collect()
    got = sorted((r["doc_id"], bytes(r["bytes"]), r["ids"]) for r in rows)
    assert got == sorted((i // 2, (t or "").encode(), library.encode_ordinary(t or "")) for i, t in enumerate(texts))


def test_offsets(spark, rank_file):
    docs = spark.createDataFrame([(1, "héllo it's 日本 12")], "doc_id long, text string")
    row = byte_pairs.encode(docs, rank_file).first()
    ranks = byte_pairs.Vocabulary(rank_file)
    assert row["offsets"] == [sum(ranks.sizes[row["ids"][:i]]) for i in range(len(row["ids"]))]


def test_empty_table(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(docs, rank_file), rank_file).count() == 0


def test_one_large_group_of_rows_is_shared_out(spark, rank_file, tmp_path):
    """A file that one task reads is encoded by several."""
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = jobs.token_round_trips(spark, str(tmp_path)).select("doc_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r["doc_id"] for r in rows) == [*range(200)] and len({r["task"] for r in rows}) > 1
