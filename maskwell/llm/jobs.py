"""The corpus operators applied to a folder of tables.

Each job takes a session and the folder that holds ``documents``, ``labels``, ``pages`` and
``quoted_conversations`` as ``<table>.parquet``, and returns one row for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskwell.llm import (byte_pairs, fingerprints, language_model, line_rules, mixing, quality_neighbours, quotations,
                          sentencepiece_dropout, sharding, simhash, warc)
from maskwell.session import spread
from maskwell.sources.tables import read_table

SHARDS = 24
GOOD = 0.7  # least score of a text that is taken for good


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(parts: int) -> Column:
    """One of ``parts`` equal folds of the documents, by the checksum of the id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were 25."""
    rows = sharding.shard_documents(read_table(spark, folder, "documents"), [1.0] * SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document under merge-dropout, and the text decoded from them."""
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    pieces = sentencepiece_dropout.encode(docs, piece_model())
    return sentencepiece_dropout.decode(pieces, piece_model())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order MinHash of every document and of an edited copy of it."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), fold(4) == 2
    model = quality_neighbours.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_neighbours.score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, without its payload."""
    return warc.archive(read_table(spark, folder, "pages")).drop("payload")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return line_rules.apply_rules(read_table(spark, folder, "documents")).drop("cleaned")


def linked_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Messages without their quotations, each with the message that it answers."""
    return quotations.link_quotations(read_table(spark, folder, "quoted_conversations"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document, learned from six sevenths of them."""
    docs, held_out = read_table(spark, folder, "documents"), fold(7) == 2
    return language_model.score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The byte-level tokens of every document, and the bytes decoded from them, by their digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    decoded = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))
