"""Judge texts by their nearest labelled neighbours in a latent semantic space.

A text becomes a vector of hashed byte trigrams, weighted by inverse document frequency.
A truncated singular value decomposition of a labelled sample gives the latent space.  The
sample's latent vectors are broadcast, every text is compared with all of them in blocks of
exact cosine products, and its ``NEIGHBOURS`` nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskwell.llm.common import no_null

TERMS = 2048  # hashed trigrams; one more term counts words that repeat the word before
LATENT = 64
SAMPLE = 4096  # labelled texts to learn from at most, half of either label
NEIGHBOURS = 15
BLOCK = 128  # texts to a matrix product
PIECE = 1 << 20  # bytes of a text counted at a time


class Model(NamedTuple):
    weights: np.ndarray  # inverse document frequency of each term
    space: np.ndarray  # terms x latent dimensions
    vectors: np.ndarray  # of the labelled texts, of length 1
    labels: np.ndarray
    usual: float  # share of label 1, for texts without any term


def terms(text: bytes) -> np.ndarray:
    """Dampened counts of a UTF-8 text's terms."""
    counts = np.zeros(TERMS + 1)
    for at in range(0, len(text), PIECE):
        x = np.frombuffer(text[at:at + PIECE + 2], np.uint8).astype(np.uint32)
        if len(x) > 2:
            code = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)
            counts[:TERMS] += np.bincount(code >> np.uint32(21), minlength=TERMS)
    words = text.split()
    counts[TERMS] = sum(map(eq, words, words[1:]))
    return np.log1p(counts).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality") -> Model:
    """Learn from a bounded sample of ``labels`` (``key``, ``label`` 0 or 1): the ``SAMPLE / 2``
    texts of either label whose keys have the lowest hashes.

    Rows without a key, a label or a text to it are passed over; one label alone is enough,
    none at all is an error."""
    usable = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    part = lambda v: usable.where(F.col("label") == v).orderBy(F.xxhash64(key), key).limit(SAMPLE // 2)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t.as_py()).astype(np.float16).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary())], ["label", "terms"])

    rows = (docs.select(key, no_null(text).cast("binary").alias("text"))
            .join(F.broadcast(part(0).union(part(1))), key)  # SAMPLE rows at most
            .select("label", "text").mapInArrow(work, "label int, terms binary").collect())
    if not rows:
        raise ValueError("no labelled text to learn from")
    rows.sort()
    y = np.array([r[0] for r in rows], np.float32)
    x = np.stack([np.frombuffer(r[1], np.float16) for r in rows]).astype(np.float32)
    weights = (np.log((1 + len(x)) / (1 + (x > 0).sum(0))) + 1).astype(np.float32)
    x = _unit(x * weights)
    space = np.random.default_rng(0).standard_normal((x.shape[1], LATENT)).astype(np.float32)
    for _ in range(8):  # subspace iteration towards the leading right singular vectors
        space = np.linalg.qr(x.T @ (x @ space))[0]
    return Model(weights, space, _unit(x @ space), y, float(y.mean()))


def votes(model: Model, texts: list[bytes]) -> np.ndarray:
    """The similarity-weighted vote (0 to 1) on each text."""
    x = np.stack([terms(t) for t in texts])
    near = _unit((x * model.weights) @ model.space) @ model.vectors.T
    k = min(NEIGHBOURS, near.shape[1])
    at = np.argpartition(near, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(near, at, 1), 0) ** 2
    total = weight.sum(1)
    vote = (weight * model.labels[at]).sum(1) / np.maximum(total, 1e-9)
    return np.where((total > 1e-6) & x.any(1), np.clip(vote, 0, 1), model.usual)


def score(model: Model, text: Column) -> Column:
    """The vote on a text column, from 0 to 1.

    Texts of fewer than three bytes, null ones too, have no trigrams and get the sample's share
    of label 1."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def work(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([votes(shared.value, texts[at:at + BLOCK].to_pylist())
                                        for at in range(0, len(texts), BLOCK)] or [np.zeros(0)]), pa.float64())

    return F.arrow_udf(work, "double")(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))
