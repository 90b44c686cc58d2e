"""Encode texts with a byte-level BPE vocabulary, and decode them.

Texts are first split into words, numbers, signs, contractions and white space, and pairs of
bytes merge inside these only.  The split runs over all characters of many texts at once: each
character's class is a function from the state before it to the state after it.  Functions
compose in any grouping, so rows of characters are composed side by side, a scan over the rows
gives each its first state, and a second pass finds where the slices begin.

Each distinct slice is merged once while it is remembered.  The offsets of the tokens stay with
their ids and tell decoding where the bytes of each go.
"""

from __future__ import annotations

import base64
import heapq
from bisect import bisect
from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskwell.llm.common import no_null

REMEMBERED = 1 << 21  # bytes of slices whose tokens a task remembers, about
LONG = 128  # bytes; longer slices are merged one by one
TOGETHER = 1 << 13  # shorter ones of about one length are merged together
HELD = 1 << 20  # characters or tokens that are worked on together

# Classes of characters.  BLANK_END and WHITE_END are the last of a run of white space before
# something else; SHORT and FULL are apostrophes before one or two letters of a contraction.
END, LETTER, NUMBER, SIGN, BLANK, BLANK_END, WHITE, WHITE_END, SHORT, FULL = range(10)
# States after a character: a slice is over, or what goes on in it.
OVER, LETTERS, NUMBERS, SIGNS, JOINS, SPACES, ONE_MORE, TWO_MORE = range(8)
# Where a slice goes on: (class, state before it) -> state.  Elsewhere a new one begins.
GOES_ON = {
    (LETTER, LETTERS): LETTERS, (LETTER, JOINS): LETTERS, (LETTER, ONE_MORE): OVER, (LETTER, TWO_MORE): ONE_MORE,
    (NUMBER, NUMBERS): NUMBERS, (NUMBER, JOINS): NUMBERS,
    **{(kind, state): SIGNS for kind in (SIGN, SHORT, FULL) for state in (SIGNS, JOINS)},
    (BLANK, SPACES): SPACES, (WHITE, SPACES): SPACES,
}
BEGINS = {END: OVER, LETTER: LETTERS, NUMBER: NUMBERS, SIGN: SIGNS, BLANK: SPACES, BLANK_END: JOINS, WHITE: SPACES,
          WHITE_END: OVER, SHORT: ONE_MORE, FULL: TWO_MORE}
NEXT = np.array([[GOES_ON.get((kind, state), BEGINS[kind]) for state in range(8)] for kind in BEGINS], np.uint8).ravel()
CUTS = np.array([[(kind, state) not in GOES_ON for state in range(8)] for kind in BEGINS]).ravel()


class Vocabulary:
    """The tokens of a rank file: ``ranks`` by bytes, and the bytes of all ids in a row (``spelled``),
    where id ``i`` begins at ``starts[i]`` and has ``sizes[i]`` bytes.  ``pairs`` are the neighbours
    that make a token, and ``merged`` that token.  ``kinds`` has the class of every code point by the
    Unicode tables of the tokenizer library."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.spelled = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)])
        halves = sorted((self.ranks[t[:k]] << 32 | self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                        for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks)
        self.pairs, self.merged = np.array([*halves, (np.iinfo(np.int64).max, 0)]).T.copy()
        self.kinds = np.full(0x110000, SIGN, np.uint8)
        single = {bytes([i]): i for i in range(256)}
        every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
            found = bytes(tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
                          .encode_ordinary(every)).decode()
            self.kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind


def classes(codes: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The class of each character; ``ends`` are the places between texts."""
    kind = kinds[codes]
    kind[ends] = END
    after, later = np.append(codes[1:], 0), np.append(codes[2:], (0, 0))
    white, solid = kind == WHITE, np.append((kind[1:] != WHITE) & (kind[1:] != END), False)
    kind[white] = np.where(codes[white] == ord(" "), BLANK, WHITE) + solid[white]
    quotes = np.flatnonzero((codes == ord("'")) & (kind == SIGN))
    one, two = after[quotes], later[quotes]
    kind[quotes[np.isin(one, [*map(ord, "stmd")])]] = SHORT
    full = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    kind[quotes[np.logical_or.reduce(full)]] = FULL
    return kind


def cuts(kind: np.ndarray) -> np.ndarray:
    """The places where a slice begins, from the class of each character."""
    width = isqrt(len(kind)) + 1
    rows = -(-len(kind) // width)
    steps = np.zeros(rows * width, np.intp)
    steps[:len(kind)] = kind
    steps = np.ascontiguousarray(steps.reshape(rows, width).T) * 8
    reach = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))  # the state after a row for each one before it
    for step in steps:
        reach = NEXT[step[:, None] + reach]
    shift = 1
    while shift < rows:
        reach[shift:] = np.take_along_axis(reach[shift:], reach[:-shift].astype(np.intp), 1)
        shift *= 2
    state = np.append(OVER, reach[:-1, OVER])
    begins = np.empty(steps.shape, bool)
    for i, step in enumerate(steps):
        begins[i] = CUTS[step + state]
        state = NEXT[step + state]
    return np.flatnonzero(begins.T.ravel()[:len(kind)])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one slice: the pair of neighbours with the lowest rank merges first, on ties
    the leftmost."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))  # by a part's first byte; 0: it has merged
    agenda = []

    def offer(i: int) -> None:
        if i >= 0 and (j := end[i]) < n and (rank := ranks.get(piece[i:end[j]])) is not None:
            heapq.heappush(agenda, (rank, i, j, end[j]))

    for i in range(n):
        offer(i)
    while agenda:
        _, i, j, k = heapq.heappop(agenda)
        if end[i] == j and end[j] == k:  # else a merge nearby came first
            end[i], end[j], before[k] = k, 0, i
            offer(i)
            offer(before[i])
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


def merge_all(pieces: list[bytes], words: Vocabulary) -> list[bytes]:
    """What ``merge`` gives for each slice, as packed 32-bit ids: in each turn every slice merges
    its first pair."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1  # with an end that never merges
    starts = np.cumsum(sizes) - sizes
    ids = np.full(sizes.sum(), len(words.sizes))
    there = np.ones(len(ids), bool)
    there[starts - 1] = False
    ids[there] = words.single[np.frombuffer(b"".join(pieces), np.uint8)]
    after, before = np.roll(np.arange(len(ids)), -1), np.arange(len(ids)) - 1
    none, agenda = np.iinfo(np.int64).max, np.empty(len(ids), np.int64)

    def offer(i: np.ndarray) -> None:
        pair = ids[i] << 32 | ids[after[i]]
        at = np.searchsorted(words.pairs, pair)
        agenda[i] = np.where(words.pairs[at] == pair, words.merged[at] << 32 | i, none)

    offer(np.arange(len(ids)))
    while len(best := (first := np.minimum.reduceat(agenda, starts))[first < none]):
        i = best & 0xFFFFFFFF
        j = after[i]
        ids[i], there[j], agenda[j] = best >> 32, False, none
        after[i] = after[j]
        before[after[j]] = i
        offer(i)
        offer(before[i])
    ends = (4 * np.cumsum(np.add.reduceat(there, starts, dtype=np.int64))).tolist()
    packed = ids[there].astype(np.int32).tobytes()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


class Known:
    """The tokens of the slices met so far, as packed 32-bit ids."""

    def __init__(self, words: Vocabulary):
        self.words, self.tokens, self.size = words, {}, 0
        self.whole = {token: np.int32(rank).tobytes() for token, rank in words.ranks.items()}

    def learn(self, slices: list[bytes]) -> None:
        """Merge new slices; when too many are known, only those of ``slices`` stay."""
        if self.size > REMEMBERED:
            self.tokens = {x: self.tokens[x] for x in slices if x in self.tokens}
            self.size = sum(map(len, self.tokens))
        new = sorted((x for x in slices if x not in self.whole and x not in self.tokens), key=len)
        self.size += sum(map(len, new))
        short = bisect(new, LONG, key=len)
        for start in range(0, short, TOGETHER):
            part = new[start:min(start + TOGETHER, short)]
            self.tokens.update(zip(part, merge_all(part, self.words)))
        for piece in new[short:]:
            self.tokens[piece] = np.array(merge(piece, self.words.ranks), np.int32).tobytes()

    def of(self, slices: list[bytes]) -> list[bytes]:
        """The tokens of different slices; one that is a token itself stays whole."""
        self.learn(slices)
        return [self.whole.get(x) or self.tokens[x] for x in slices]


def encode_texts(texts: list[str], known: Known) -> list[np.ndarray]:
    """The ids of each text.  Only different slices are looked up; the others share their tokens."""
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    begins = cuts(classes(codes, ends, known.words.kinds))
    widths = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
    places = np.append(0, np.cumsum(widths))[np.append(begins, len(codes))]
    slices = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(places), pa.py_buffer(joined.encode())])
    slices = slices.dictionary_encode()
    tokens, kind = known.of(slices.dictionary.to_pylist()), slices.indices.to_numpy()
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
    after = np.searchsorted(begins, ends)  # what stands between texts has no tokens
    counts = sizes[kind]
    counts[after] = 0
    last = np.cumsum(counts)
    first = (np.cumsum(sizes) - sizes)[kind] - last + counts
    ids = np.frombuffer(b"".join(tokens), np.int32)[np.arange(last[-1]) + np.repeat(first, counts)]
    return [ids[a:b] for a, b in pairwise([0, *last[after].tolist()])]


def held(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs ``start, end`` of rows with about ``HELD`` of ``sizes`` together."""
    turn = np.cumsum(sizes) // HELD
    edges = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in pairwise(edges) if a < b)


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids, offsets`` for every row: the tokens of the text, and the byte of its UTF-8 form at
    which each begins.

    No special tokens are added or read.  Null and empty texts have no tokens; repeated rows get
    theirs each.  The file is read on the driver only."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(rank_file))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sizes = Known(shared.value), shared.value.sizes
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in held(np.array([*map(len, texts)], np.int64)):
                found = encode_texts(texts[a:b], known)
                offsets = [np.cumsum(sizes[i]) - sizes[i] for i in found]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b], *(pa.array(x, pa.list_(pa.int32())) for x in (found, offsets))],
                    [key, "ids", "offsets"])

    rows = docs.select(F.col(key).alias("id"), no_null(text).alias("text"))
    return rows.mapInArrow(work, f"`{key}` {rows.schema['id'].dataType.simpleString()}, ids array<int>, offsets array<int>")


def decode(encoded: DataFrame, rank_file: str, key: str = "doc_id", ids: str = "ids",
           offsets: str = "offsets") -> DataFrame:
    """``key, ids, bytes`` for every row: what the tokens spell, each put at its offset.

    The bytes are UTF-8 if the tokens are those of a whole text.  Null ids spell nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(rank_file))

    def spell(ids: np.ndarray, offsets: np.ndarray, counts: np.ndarray, words: Vocabulary) -> list[bytes]:
        sizes = words.sizes[ids]
        last = np.cumsum(counts)
        total = np.append(0, np.cumsum(sizes))[last]  # bytes up to the end of each text
        first = np.append(0, total[:-1])
        places = offsets + np.repeat(first, counts)
        out = words.spelled[np.arange(total[-1]) + np.repeat(words.starts[ids] - places, sizes)].tobytes()
        return [out[a:b] for a, b in zip(first.tolist(), total.tolist())]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for a, b in held(counts):
                parts = [batch[c][a:b].flatten().to_numpy() for c in ("ids", "offsets")]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b], batch["ids"][a:b], pa.array(spell(*parts, counts[a:b], shared.value), pa.binary())],
                    [key, "ids", "bytes"])

    rows = encoded.select(F.col(key).alias("id"), F.col(ids).alias("ids"), F.col(offsets).alias("offsets"))
    return rows.mapInArrow(work, f"`{key}` {rows.schema['id'].dataType.simpleString()}, ids array<int>, bytes binary")
