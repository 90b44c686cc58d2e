"""Prepare a corpus of documents for training, in five stages.

Each stage takes the documents that the one before kept, and its result is written before the
next one starts, so a run that loses executors goes on from files.  The last stage returns the
pieces of each text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskwell.llm import jobs, line_rules, mixing, quality_neighbours, sentencepiece_dropout, simhash
from maskwell.llm.common import stored
from maskwell.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "copy"]  # copy numbers the repeats of a document


def follow_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules and cut lines that a whole host repeats."""
    judged = line_rules.apply_rules(docs, carry=["lang", "source"])
    return judged.where("kept").select("doc_id", F.col("cleaned").alias("text"), "lang", "source",
                                       F.char_length("cleaned").cast("long").alias("n_chars"), F.lit(1).alias("copy"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled neighbours vote against."""
    model = quality_neighbours.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.select(COLUMNS).where(quality_neighbours.score(model, F.col("text")) >= jobs.GOOD)


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``own``, which tells documents apart whose ids are null or repeated."""
    own = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("digest"))
    return docs.select(*COLUMNS, own.alias("own"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Documents with null or repeated ids count each; among them the smallest hash of the text decides."""
    docs = identified(docs)
    first = simhash.near_duplicates(docs, key="own").select(F.col("component_id").alias("first")).distinct()
    return docs.join(first, F.col("own").eqNullSafe(F.col("first"))).dropDuplicates(["own"]).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights.

    A document comes as often as the mix takes its words, rounded."""
    docs = identified(docs)
    times = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")
    taken = mixing.mix(docs, key="own").where("taken > 0").groupBy(F.col("own").alias("of")).agg(times).where("times > 0")
    return (docs.join(taken, F.col("own").eqNullSafe(F.col("of")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into pieces; every copy of a document has its own spellings."""
    return sentencepiece_dropout.encode(docs, jobs.piece_model(), copy="copy")


STAGES = [
    ("quality rules", follow_rules),
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
