"""Score texts with a log-bilinear neural language model, beside a unigram model.

Words fall into ``CLASSES`` classes by their last bytes.  The neural model predicts a word's
class from the classes of the two words before it: each class has a vector, the vectors of
the context are combined linearly, and the product with each class's output vector gives its
log-probability after normalisation.  It is trained on the counts of all class triples, with
noise-contrastive estimation.  Within its class a word has its share of the corpus counts:

    P(word | context) = P(class | context) x (count + 1) / (words + distinct words + 1 of the class)

so all texts, also those with unknown words, have a proper probability.

The ``HEAD`` most frequent words are looked up in a broadcast table, the rest by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskwell.llm.common import no_null, stored

CLASSES = 128
SUFFIX = 3  # bytes of a word that decide its class
END = b""  # the word that ends each text; its class, 0, also stands before the text
HEAD = 250_000
TEXTS = 2_000  # texts counted at a time
HELD = 500_000  # distinct words that a task holds before it passes their counts on
VECTOR, NOISE, STEPS, SAMPLES, RATE = 32, 8, 1500, 1024, 0.1


def _class(word: bytes) -> int:
    return 1 + (xxhash.xxh64_intdigest(word[-SUFFIX:], 42) & 0xFFFFFFFF) % (CLASSES - 1) if word else 0


class Words(dict):
    """Numbers for the words a task has met, in order, with their classes."""

    def __init__(self):
        self.classes: list[int] = []

    def __missing__(self, word: bytes) -> int:
        self.classes.append(_class(word))
        self[word] = i = len(self)
        return i


def _tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _triples(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Context and class of each token as one number, for texts that begin at ``starts``.

    Each text ends with class 0, so only the first context reaches past its start."""
    before = np.concatenate([[0, 0], classes[:-1]])
    first = before[:-1].copy()
    first[starts] = 0
    return (first * CLASSES + before[1:]) * CLASSES + classes


def _numbered(words: Words, texts) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts in one array, and where each text starts."""
    ids = [np.fromiter(map(words.__getitem__, _tokens(t.as_py())), np.int64) for t in texts]
    return np.concatenate(ids), np.cumsum([0, *map(len, ids[:-1])])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts, triples = Words(), np.zeros(0, np.int64), np.zeros(CLASSES**3, np.int64)

    def rows(word, code, n):
        return pa.RecordBatch.from_arrays([pa.array(word, pa.binary()), pa.array(code, pa.int64()),
                                           pa.array(n, pa.int64())], ["word", "triple", "n"])

    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            ids, starts = _numbered(words, batch["text"].slice(at, TEXTS))
            more = np.bincount(ids, minlength=len(words))
            more[:len(counts)] += counts
            counts = more
            triples += np.bincount(_triples(np.array(words.classes)[ids], starts), minlength=CLASSES**3)
            if len(words) > HELD:
                yield rows(list(words), [None] * len(words), counts)
                words, counts = Words(), np.zeros(0, np.int64)
    at = np.flatnonzero(triples)
    yield rows(list(words), [None] * len(words), counts)
    yield rows([None] * len(at), at, triples[at])


def train(triples: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Train the log-bilinear model; returns ``log10 P(class | context)`` for all contexts.

    Each step tells ``SAMPLES`` real triples, drawn by count, from ``NOISE`` times as many with
    a class drawn by frequency alone."""
    rng = np.random.default_rng(seed)
    share = np.bincount(triples % CLASSES, counts, CLASSES) + 1.0
    share /= share.sum()
    noise = np.log(NOISE * share)
    normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    inputs = normal(2, CLASSES, VECTOR)  # context vectors, already combined by place
    outputs, bias = normal(CLASSES, VECTOR), np.log(share).astype(np.float32)
    squares = [np.full_like(p, 1e-6) for p in (inputs, outputs, bias)]
    total, drawn, one = np.cumsum(counts), np.cumsum(share), np.eye(CLASSES, dtype=np.float32)
    for _ in range(STEPS if len(triples) else 0):
        real = triples[np.searchsorted(total, rng.random(SAMPLES) * total[-1], "right")]
        a, b = real // CLASSES**2, real // CLASSES % CLASSES
        target = np.concatenate([(real % CLASSES)[:, None], np.minimum(
            np.searchsorted(drawn, rng.random((SAMPLES, NOISE))), CLASSES - 1)], 1)
        context = inputs[0][a] + inputs[1][b]
        logit = np.take_along_axis(context @ outputs.T + (bias - noise), target, 1)
        error = 1 / (1 + np.exp(-logit))
        error[:, 0] -= 1
        # gradients by class, as products with the errors laid out by class
        by_class = np.bincount((np.arange(SAMPLES)[:, None] * CLASSES + target).ravel(), error.ravel(),
                               SAMPLES * CLASSES).reshape(SAMPLES, CLASSES).astype(np.float32)
        back = by_class @ outputs
        grads = [np.stack([one[x].T @ back for x in (a, b)]), by_class.T @ context, by_class.sum(0)]
        for p, s, g in zip((inputs, outputs, bias), squares, grads):
            g = g / SAMPLES
            s += g * g
            p -= RATE * g / np.sqrt(s)
    context = (inputs[0][:, None] + inputs[1][None]).reshape(-1, VECTOR)
    logit = context @ outputs.T + bias
    logit -= logit.max(1, keepdims=True)
    return ((logit - np.log(np.exp(logit).sum(1, keepdims=True))) / np.log(10)).astype(np.float32).ravel()


def score_texts(docs: DataFrame, learn_from: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    A text's tokens are its words, A-Z in lower case, and one end.  ``base_score`` adds up the
    unigram model's ``log10((count + 1) / (tokens + distinct + 1))``, ``score`` the neural
    model's.  Null texts count as empty and have the end only.  With nothing to learn from,
    every word is unknown."""
    spark = docs.sparkSession
    body = no_null(text).cast("binary").alias("text")
    counted = stored(learn_from.select(body).mapInArrow(_count, "word binary, triple long, n long")
                     .groupBy("word", "triple").agg(F.sum("n").alias("n")), "language_model_counts")
    words = counted.where("word is not null")
    suffix = F.expr(f"substring(word, -{SUFFIX}, {SUFFIX})")
    of = F.when(F.octet_length("word") == 0, 0).otherwise(
        1 + F.xxhash64(suffix).bitwiseAND(F.lit(0xFFFFFFFF)) % (CLASSES - 1))
    sizes = np.zeros((CLASSES, 2), np.int64)
    for c, n, v in words.groupBy(of.alias("class")).agg(F.sum("n"), F.count("*")).collect():
        sizes[int(c)] = n, v
    tokens, distinct = map(int, sizes.sum(0))
    seen = counted.where("triple is not null").select("triple", "n").toArrow().sort_by("triple")
    model = train(seen["triple"].to_numpy(), seen["n"].to_numpy()) - np.tile(
        np.log10(sizes.sum(1) + 1).astype(np.float32), CLASSES**2)
    head = words.orderBy(F.desc("n"), "word").limit(HEAD).select("word", "n").toArrow()
    known = dict(zip(head["word"].to_pylist(), np.log10(head["n"].to_numpy() + 1.0).tolist()))
    shared = spark.sparkContext.broadcast((model, known))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value
        words, logs = Words(), np.zeros(0)
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, len(b), TEXTS)):
            ids, starts = _numbered(words, batch["text"])
            new = islice(words, len(logs), None)
            logs = np.append(logs, [known.get(w, 0.0) for w in new])
            log, rare = logs[ids], np.flatnonzero(logs[ids] == 0)
            names = np.array(list(words), object)[ids[rare]]
            ends = np.append(starts, len(ids))
            tail = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ends), pa.int32()),
                                            pa.array(names, pa.binary()))
            n, classes = np.diff(ends), model[_triples(np.array(words.classes)[ids], starts)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n), pa.array(n - tail.value_lengths().to_numpy()),
                 pa.array(np.add.reduceat(log, starts)),
                 pa.array(np.add.reduceat(classes, starts, dtype=np.float64)), tail],
                ["id", "n_tokens", "n_head", "head", "classes", "tail"])
            if len(words) > HELD:
                words, logs = Words(), np.zeros(0)

    rows = docs.select(F.col(key).alias("id"), body)
    kind = rows.schema["id"].dataType.simpleString()
    scored = stored(rows.mapInArrow(work, f"id {kind}, n_tokens long, n_head long, head double, classes double, "
                                          "tail array<binary>")
                    .withColumn("row", F.monotonically_increasing_id()), "language_model_texts")
    # Words that the corpus lacks add log10(0 + 1) = 0, so the join may leave them out.
    tail = (scored.select("row", F.explode("tail").alias("word")).join(words, "word")
            .groupBy("row").agg(F.count("*").alias("n_tail"), F.sum(F.log10(F.col("n") + 1)).alias("log_tail")))
    logs = F.col("head") + F.coalesce("log_tail", F.lit(0.0))
    return scored.join(tail, "row", "left").select(
        F.col("id").alias(key), "n_tokens", (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (logs + F.col("classes")).alias("score"))
