"""Document fingerprints by Order MinHash.

MinHash compares sets, so it can't tell a text from the same text with its parts moved.
Order MinHash keeps some of the order: of the k-mers (here of words) it selects a few
minimal ones under a random order, puts them back into text order and hashes that tuple.
A k-mer carries its occurrence number, so repeats count too.  The more of two texts can
be aligned by few edits, the more of their tuples agree.

One hash gives most of the random orders at once: its highest bits deal the numbered k-mers into
bins, one for each tuple.  A tuple's order begins with the k-mers of its own bin; all others follow
by a second hash keyed by the bin.  So only bins with too few k-mers, as in short texts, look
through the whole text, and texts of any length compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskwell.llm.common import SPACE, let, no_null

BINS_LOG2 = 6  # 64 tuples to a text
TUPLE = 2  # k-mers to a tuple
K = 2  # words to a k-mer


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - BINS_LOG2)


def _sketch(kmers: Column, mask: Column) -> Column:
    """Tuples of the hashed k-mers, as ``bin * 65536 + 16 bits of the tuple's hash``.

    The low bits of a sorted number, those of ``mask``, hold a k-mer's place in the text."""
    place = lambda x: x.bitwiseAND(mask)
    put = lambda h, at: h.bitwiseOR(mask) - mask + at
    same = lambda s, i: s[i].bitwiseOR(mask) == s[i - 1].bitwiseOR(mask)

    def numbered(s: Column) -> Column:
        """The second hash of each k-mer, from its first hash and its occurrence number."""
        starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | ~same(s, i))
        lengths = let(starts, lambda st: F.transform(
            st, lambda a, j: F.coalesce(F.get(st, j + 1), F.size(s)) - a))
        nth = F.flatten(F.transform(lengths, lambda n: F.sequence(F.lit(1), n)))
        return let(nth, lambda occurrence: F.transform(
            s, lambda x, i: put(F.xxhash64(kmers[place(x).cast("int")], occurrence[i]), place(x))))

    def hashed(b: Column, members: Column) -> Column:
        in_order = F.transform(F.array_sort(F.transform(members, place)), lambda p: kmers[p.cast("int")])
        return (b * 65536 + F.pmod(F.xxhash64(in_order), F.lit(65536))).cast("int")

    def filled(s: Column, b: Column) -> Column:
        """The minimal k-mers of the whole text in the order of bin ``b``."""
        order = F.transform(s, lambda x: put(F.when(_bin(x) == b, F.lit(-1 << 63)).otherwise(
            F.shiftrightunsigned(F.xxhash64(F.shiftrightunsigned(x, 32), b), 1)), place(x)))
        return F.slice(F.sort_array(order), 1, TUPLE)

    def tuples(s: Column, chosen: Column) -> Column:
        full = F.filter(F.sequence(F.lit(0), F.size(chosen) - 1), lambda i: (
            (i == 0) | (_bin(chosen[i]) != _bin(chosen[F.greatest(i - 1, F.lit(0))])))
            & F.coalesce(_bin(F.get(chosen, i + TUPLE - 1)) == _bin(chosen[i]), F.lit(False)))
        every = F.array(*[F.lit(b).cast("long") for b in range(1 << BINS_LOG2)])
        return let(full, lambda f: F.sort_array(F.concat(
            F.transform(f, lambda i: hashed(_bin(chosen[i]), F.slice(chosen, i + 1, TUPLE))),
            F.transform(F.array_except(every, F.transform(f, lambda i: _bin(chosen[i]))),
                        lambda b: hashed(b, filled(s, b))))))

    by_kmer = F.sort_array(F.transform(kmers, put))
    by_hash = let(by_kmer, lambda s: F.sort_array(numbered(s)))
    minimal = lambda s: F.filter(s, lambda x, i: (i < TUPLE) | (_bin(x) != _bin(s[F.greatest(i - TUPLE, F.lit(0))])))
    return let(by_hash, lambda s: let(minimal(s), lambda chosen: tuples(s, chosen)))


def sketch(text: Column) -> Column:
    """The fingerprint of a text as an array of integers, one for each bin.

    Every word starts a k-mer; the last ones are shorter.  An empty text counts as one
    empty word, so empty texts equal each other only."""
    kmers = let(F.split(text, SPACE), lambda w: F.transform(
        w, lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, K)])))
    all_places = lambda h: F.conv(F.repeat(F.lit("1"), F.length(F.bin(F.size(h)))), 2, 10).cast("long")
    return let(kmers, lambda h: let(all_places(h), lambda mask: _sketch(h, mask)))


def as_text(a: Column) -> Column:
    """A fingerprint as text: six hex digits for each bin."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal tuples (0 to 1)."""
    return F.size(F.array_intersect(a, b)) / F.lit(float(1 << BINS_LOG2))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next smaller key; the row with
    the smallest key gets those of the largest.

    Rows are dealt into ranges of the key, each range also receives the first row of the
    range below it, and a window in each range does the rest: whole rows move once, and
    only one key for each range meets on the driver.  Rows without a key have no place in
    the order: no row precedes them, and they get the values of the largest key, or
    their own where no row has a key."""
    spark = docs.sparkSession
    unkeyed, docs = docs.where(F.col(key).isNull()), docs.where(F.col(key).isNotNull())
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = sorted(set(docs.select(F.col(key).cast("double").alias("k")).approxQuantile(
        "k", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    cut = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<double>")
    ranged = lambda df: df.withColumn("range", F.size(F.filter(cut, lambda c: c <= F.col(key).cast("double"))))
    tops = sorted(ranged(docs.select(key)).groupBy("range").agg(F.max(key).alias("top")).collect())
    if not tops:
        return unkeyed.select(key, *columns, *[F.col(c).alias(f"next_{c}") for c in columns])
    largest = docs.where(F.col(key) == F.lit(tops[-1]["top"])).orderBy(*columns).limit(1).select(F.struct(*columns)).scalar()
    unkeyed = unkeyed.withColumn("largest", largest).select(
        key, *columns, *[F.col("largest")[c].alias(f"next_{c}") for c in columns])
    follows = [(r, tops[i - 1]["top"]) for i, (r, _) in enumerate(tops)]
    edges = spark.createDataFrame(follows, f"range int, {key} {docs.schema[key].dataType.simpleString()}")
    extra = (docs.where(F.col(key).isin([t for _, t in follows]))
             .join(F.broadcast(edges), key).select(key, *columns, "range", F.lit(True).alias("extra")))
    order = Window.partitionBy("range").orderBy("extra", F.desc_nulls_last(key), *columns)
    rows = ranged(docs).select(key, *columns, "range", F.lit(False).alias("extra")).union(extra)
    return (rows.select(key, *columns, "extra", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("extra")).drop("extra").union(unkeyed))


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text with its second half replaced by the start
    of the next document, and compare: an edited text should stay closer than another one.

    Returns ``key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.  Null texts count as empty; an only document is its own next one.  Repeated rows
    stay, each followed by the next of them."""
    docs = docs.select(key, no_null(text).alias("text")).withColumn("sketch", sketch(F.col("text")))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    return (with_next(docs, key, ["text", "sketch"])
            .select(key, n.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
            .withColumn("edited_sketch", sketch(F.col("edited")))
            .select(key, "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("sketch")).alias("fingerprint"),
                    as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                    likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                    likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next")))
