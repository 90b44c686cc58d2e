"""Link messages by what they quote, and order conversations by who answers whom.

Mail and forum replies quote earlier messages in lines that begin with ``>``, once for each level, or
between double quotes after ``You wrote:``.  Passages (runs of lines of one level, ended by a blank
line) are cut into lines and sentences, which are normalised and hashed.  What is quoted belongs to the
latest earlier message of the conversation that wrote it itself.  A reply answers the message that
it quotes most at its lowest level, so a stock phrase that others wrote too decides nothing
beside a longer quotation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskwell.llm.common import let, no_null, stored

MARKS = r"^(\s*>)+"
INLINE = r'(?m)^You wrote: "([^"\n]*)"[ \t]*'  # a quotation before the text of the same line
ANNOUNCED = r"(?m)^Earlier message:[ \t]*\r?\n(?=[ \t]*>)"
CUT = r"(\.\.\.|…)\s*$"  # ends a quotation that was cut short
FIRST_WORDS = r"^\S+ \S+ \S+"  # by which a sentence is known that was cut short
BLOCK = 1024  # turns of a conversation that are searched together


def passages(text: Column) -> Column:
    """The passages of a text, in order, as an array of ``(level, body)``; level 0 is unquoted."""
    level = lambda x: F.regexp_count(F.regexp_extract(x, MARKS, 0), F.lit(">"))
    line = lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, MARKS, "").alias("body"))
    blank = lambda x: F.btrim(x["body"]) == ""
    starts = lambda ls: F.filter(F.sequence(F.lit(0), F.size(ls) - 1), lambda i: ~blank(ls[i]) & (
        (i == 0) | blank(ls[F.greatest(i - 1, F.lit(0))]) | (ls[i]["level"] != ls[F.greatest(i - 1, F.lit(0))]["level"])))
    cut = lambda ls, st: F.transform(st, lambda a, j: F.struct(ls[a]["level"].alias("level"), F.array_join(F.transform(
        F.slice(ls, a + 1, F.coalesce(F.get(st, j + 1), F.size(ls)) - a), lambda x: x["body"]), "\n").alias("body")))
    return let(F.transform(F.split(text, "\r?\n"), line), lambda ls: let(starts(ls), lambda st: cut(ls, st)))


def _pieces(level: Column, body: Column) -> Column:
    """``hash, size`` of a passage, its lines and its sentences.

    They are equal for texts that differ in case, punctuation, spacing or line breaks only.  Sentences
    also have a hash of their first words, which finds quotations that were cut short."""
    sentences = F.split(F.regexp_replace(body, r"\s*\n\s*", " "), r"(?<=[.!?])\s+|(?<=[。！？])")
    plain = lambda x: F.btrim(F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]+", " "))
    texts = F.transform(F.array_distinct(F.concat(F.array(body), F.split(body, "\n"), sentences)), lambda x: F.struct(
        plain(x).alias("plain"), F.length(F.btrim(x)).alias("size"), x.rlike(CUT).alias("cut")))
    whole = lambda ts: F.transform(F.filter(ts, lambda x: x["plain"] != ""), lambda x: F.struct(
        F.xxhash64(x["plain"]).alias("hash"), x["size"].alias("size")))
    begun = lambda ts: F.transform(F.filter(ts, lambda x: ((level == 0) | x["cut"]) & x["plain"].rlike(FIRST_WORDS)),
                                   lambda x: F.struct(F.xxhash64(F.regexp_extract(x["plain"], FIRST_WORDS, 0), F.lit("...")).alias("hash"),
                                                      x["size"].alias("size")))
    return let(texts, lambda ts: F.concat(whole(ts), begun(ts)))


def _with_origins(pieces: DataFrame) -> DataFrame:
    """Add ``origin``, the latest turn before ``t`` that wrote the piece, to ``c, t, level, hash, size``.

    Turns are searched in blocks, and each block also gets the last writer before it, so that no
    phrase of a very long conversation has to pass through one task."""
    wrote = F.when(F.col("level") == 0, F.col("t"))
    said = pieces.withColumn("block", F.floor(F.col("t") / BLOCK))
    blocks = said.groupBy("c", "hash", "block").agg(F.max(wrote).alias("last"))
    earlier = Window.partitionBy("c", "hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(blocks.select("c", "hash", "block", F.max("last").over(earlier).alias("before"))
                    .where("before is not null"), "quotations_blocks")
    within = Window.partitionBy("c", "hash", "block").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    return (said.withColumn("near", F.max(wrote).over(within)).join(before, ["c", "hash", "block"], "left")
            .withColumn("origin", F.coalesce("near", "before")).drop("block", "near", "before"))


def link_quotations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                    text: str = "text") -> DataFrame:
    """``conversation, turn, text, reply_to, thread, level`` for every row of ``messages``.

    ``text`` keeps the unquoted passages, with a blank line between them.  ``reply_to`` is the
    turn answered, null where nothing quoted is found in an earlier turn.  ``thread`` is the turn
    that the replies lead back to and ``level`` the number of steps to it: sorted by
    ``conversation, thread, level, turn``, every message follows the one that it answers.

    Null texts count as empty.  Rows without a conversation or turn stay, as threads of their
    own.  Repeated rows get the same links."""
    marked = F.regexp_replace(F.regexp_replace(no_null(text), INLINE, "> $1\n"), ANNOUNCED, "")
    rows = stored(messages.select(F.col(conversation).alias("c"), F.col(turn).alias("t"),
                                  passages(marked).alias("passages")), "quotations")
    pieces = stored(rows.where("c is not null and t is not null").select("c", "t", F.explode("passages").alias("p"))
                    .select("c", "t", "p.level", F.inline(_pieces(F.col("p.level"), F.col("p.body"))))
                    .groupBy("c", "t", "level", "hash").agg(F.max("size").alias("size")), "quotations_pieces")
    sought = stored(pieces.where("level > 0").select("c", "hash").distinct(), "quotations_sought")
    quoted = (_with_origins(pieces.join(sought, ["c", "hash"], "left_semi")).where("level > 0 and origin is not null")
              .groupBy("c", "t", "origin").agg(F.min("level").alias("level"), F.sum("size").alias("size")))
    answers = quoted.groupBy("c", "t").agg(
        F.max(F.struct(-F.col("level"), "size", "origin"))["origin"].alias("reply_to"))
    # Each message points to the one it answers; pointers double their reach until all end at a thread's start.
    ahead = stored(answers.select("c", "t", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).alias("level")),
                   "quotations_threads")
    while True:
        step = ahead.select("c", F.col("t").alias("thread"), F.col("thread").alias("further"),
                            F.col("level").alias("more"))
        joined = ahead.join(step, ["c", "thread"], "left")
        if joined.where("further is not null").isEmpty():
            break
        ahead = stored(joined.select("c", "t", "reply_to", F.coalesce("further", "thread").alias("thread"),
                                     (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")),
                       "quotations_threads")
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: F.regexp_replace(p["body"], r"^\s+|\s+$", "")),
                       "\n\n")
    return rows.join(ahead, ["c", "t"], "left").select(
        F.col("c").alias(conversation), F.col("t").alias(turn), own.alias("text"), "reply_to",
        F.coalesce("thread", "t").alias("thread"), F.coalesce("level", F.lit(0)).alias("level"))
