"""Quality rules for documents: word statistics, and lines repeated across a host.

Menus, notices and licence lines recur in many documents of one host.  Lines are normalised
and hashed, the distinct documents with each line are counted by host, and lines in too many
of them are removed.  A document that keeps too little of its text is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.llm.common import let, no_null, stored, word_count

LEAST_WORDS = 50  # a shorter document is rejected
REPEATED = 0.5  # so is one with a larger share of its words in repeated windows
LINE_WORDS = 3  # shorter lines recur by chance
LINE_DOCUMENTS = 20  # documents that may share a line, however large the host
SHORT_SHARE = 0.1  # of a host's documents that may share a shorter line
LEFT = 0.3  # of a document's words that must remain
BROADCAST_LINES = 1_000_000  # 8 bytes each
# A word, or three characters of a script that puts no spaces between words.
LINE_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{3}|[^ ]+"

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """The word statistics of a UTF-8 text, in the order of ``STATISTICS``.

    Words are runs of anything but ASCII white space.  Symbols are ``# * $ % & | < >``.  A
    line with words that equals an earlier one is a duplicate.  Words count as repeated in
    any window of three words that the text has twice or more."""
    words = text.split()
    n = len(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeated = 0
    if n > 3:
        seen: dict[bytes, int] = {}
        ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, n)
        pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
        twice = count[window] > 1
        inside = np.zeros(n, bool)
        for i in range(3):
            inside[i:n - 2 + i] |= twice
        repeated = int(inside.sum())
    return (n, len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)), repeated)


def _statistics(text: pa.Array) -> pa.Array:
    found = np.array([statistics(t.as_py()) for t in text], np.int64)
    names = [c.split()[0] for c in STATISTICS.split(", ")]
    return pa.StructArray.from_arrays([pa.array(c) for c in found.reshape(-1, len(names)).T], names)


def _lines(text: Column, value: Callable[[Column, Column], Column]) -> Column:
    """``value(hash, plain line)`` for each line of a text.

    Hashes are equal for lines that differ only in case, digits, punctuation or spacing, and null
    for lines without letters or digits.  Lines of numbers only must have the same numbers."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"\p{N}+", "0"), r"[^\p{L}\p{M}\p{N}\n]+", " ")
    hashed = lambda x, own: F.when(x != "", F.xxhash64(F.when(F.translate(x, "0 ", "") == "", F.btrim(own)).otherwise(x)))
    return let(F.split(text, "\n"), lambda own: F.transform(
        F.split(plain, "\n"), lambda x, i: let(F.btrim(x), lambda y: value(hashed(y, own[i]), y))))


def frequent_lines(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``host, document, frequent``: for each text, by its hash, the hashes of its lines that
    more than ``LINE_DOCUMENTS`` documents of the host have; equal texts count as one document.
    Lines of fewer than ``LINE_WORDS`` words must also be in more than ``SHORT_SHARE`` of them.

    Texts without such lines are left out."""
    found = _lines(no_null(text), lambda h, x: F.struct(
        h.alias("line"), (F.regexp_count(x, F.lit(LINE_WORD)) >= LINE_WORDS).alias("long")))
    texts = stored(docs.select(F.col(host).alias("host"), F.xxhash64(no_null(text)).alias("document"),
                               F.array_distinct(found).alias("lines")).dropDuplicates(["host", "document"]), "lines")
    lines = texts.select("host", "document", F.inline("lines")).where("line is not null")
    sizes = texts.groupBy(F.col("host").alias("size_host")).agg(F.count("*").alias("all"))
    frequent = stored(lines.groupBy("host", "line", "long").agg(F.count("*").alias("documents"))
                      .where(F.col("documents") > LINE_DOCUMENTS)
                      .join(sizes, F.col("host").eqNullSafe(F.col("size_host")))
                      .where(F.col("long") | (F.col("documents") > SHORT_SHARE * F.col("all")))
                      .select(F.col("host").alias("of"), F.col("line").alias("often")), "line_counts")
    return (lines.join(frequent, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("often")))
            .groupBy("host", "document").agg(F.collect_list("line").alias("frequent")))


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                carry: Sequence[str] = ()) -> DataFrame:
    """``key``, the word statistics, ``base_failed``, ``kept``, ``cleaned`` and the columns of
    ``carry`` for every row.

    ``base_failed``: fewer than ``LEAST_WORDS`` words, or more than ``REPEATED`` of them in
    repeated windows.  ``cleaned`` is the text without its host's frequent lines; ``kept`` is
    false if the base rules failed or less than ``LEFT`` of the words remain.  A null text
    counts as empty and fails.  Documents without a host share one."""
    frequent = stored(frequent_lines(docs, text, host), "frequent_lines")
    if (frequent.agg(F.sum(F.size("frequent"))).first()[0] or 0) <= BROADCAST_LINES:
        frequent = F.broadcast(frequent)
    rows = docs.select(F.col(key), F.col(host).alias("of"), no_null(text).alias("text"),
                       F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    hashes = _lines(F.col("text"), lambda h, x: h)
    left = F.filter(F.arrays_zip(F.split("text", "\n").alias("line"), hashes.alias("hash")),
                    lambda x: ~F.coalesce(F.array_contains("frequent", x["hash"]), F.lit(False)))
    cleaned = F.when(F.col("frequent").isNull(), F.col("text")).otherwise(F.array_join(left["line"], "\n"))
    joined = rows.join(frequent, F.col("of").eqNullSafe(F.col("host"))
                       & (F.xxhash64("text") == F.col("document")), "left")
    # Filters on the result would otherwise run the statistics again, in Python workers of their own.
    counted = F.arrow_udf(_statistics, STATISTICS).asNondeterministic()(F.col("text").cast("binary"))
    judged = (joined.select(key, "carried", cleaned.alias("cleaned"), counted.alias("s"))
              .select(key, "carried", "s.*", "cleaned")
              .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                          | (F.col("n_repeat_words") > REPEATED * F.col("n_words"))))
    enough = word_count(F.col("cleaned")) >= LEFT * F.col("n_words")
    return judged.select(key, *[c.split()[0] for c in STATISTICS.split(", ")], "base_failed",
                         (~F.col("base_failed") & enough).alias("kept"), "cleaned",
                         *[F.col("carried")[c].alias(c) for c in carry])
