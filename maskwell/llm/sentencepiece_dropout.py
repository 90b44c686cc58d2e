"""Encode texts with a SentencePiece merge model under seeded merge-dropout, and decode them.

Encoding starts from single characters.  An agenda holds every pair of neighbours that makes
a piece, and the best-scored one merges first.  Dropout skips a candidate when it comes up,
so a word falls into other, mostly smaller pieces and a model sees more than one spelling of
it.  Whether a candidate is skipped follows from a hash keyed by the seed, the text's key, the
candidate's piece and its place in the word: every text has spellings of its own, and the same
call always gives the same pieces.

Most words lose no merge in a given text.  Their usual pieces are kept from text to text, with
the merges that lead there, and only words that lose one of these are cut up anew.

All pieces spell out the text, and what has no piece becomes bytes, so every segmentation
decodes to the text it came from.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from maskwell.llm.common import no_null

SPACE = "▁"  # stands for a space inside pieces
CACHED = 40_000  # words whose usual pieces a task keeps
KEPT = 100  # characters; longer words are cut up one by one and not kept
HELD = 1 << 16  # characters of text whose words are cut up together
ROWS = 1 << 10  # texts or parts of them that are taken together
TOGETHER = 1 << 13  # words of about one length in a turn
SHARED = -2  # marks a hash that several pairs have
# Pieces have SPACE at their start only and no line feed, so no merge joins two of these.
UNIT = re.compile(" *[^ \n]+|\n| +")
# A part of a text: some 1,000 characters and the rest of the word.  The next begins with a space after a word, as units do.
PART = "(?s).{1,1000}+ *+[^ ]*+"


class Pieces:
    """The pieces of a model: ``ids`` and ``scores`` by piece, ``spelled`` the bytes of each id.

    For many words at once, ``symbols`` numbers all characters: by id those that are pieces, from
    ``size`` on the others.  ``pairs`` are the neighbours that make a piece, ``merged`` that
    piece, and ``ranks`` the order in which pieces merge."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.ids, self.scores, self.spelled, self.bytes = {}, {}, [], [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.spelled.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.spelled.append(b"")
            else:
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError("pieces that run over a word's end are not supported")
                self.ids[piece], self.scores[piece] = i, -model.get_score(i)
                self.spelled.append(piece.replace(SPACE, " ").encode())
        self.size = len(self.spelled)
        number = lambda part: self.ids.get(part, self.size + ord(part) if len(part) == 1 else None)
        splits = sorted((number(p[:k]) << 21 | number(p[k:]), i) for p, i in self.ids.items()
                        for k in range(1, len(p)) if None not in (number(p[:k]), number(p[k:])))
        self.pairs, self.merged = np.array([*splits, (np.iinfo(np.int64).max, 0)]).T.copy()
        self.slots = np.full(1 << 20, -1, np.int32)  # the place of a pair in ``pairs`` by its hash
        places = slot(self.pairs[:-1])
        self.slots[places] = np.arange(len(places))
        self.slots[np.bincount(places, minlength=len(self.slots)) > 1] = SHARED
        self.ranks = np.zeros(self.size, np.int64)
        self.ranks[list(self.ids.values())] = np.unique(list(self.scores.values()), return_inverse=True)[1]
        self.symbols = np.arange(self.size, self.size + 0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")], self.symbols[ord(SPACE)] = number(SPACE), self.size  # a text's own SPACE never merges

    def find(self, pair: np.ndarray) -> np.ndarray:
        """Where each pair is in ``pairs``, if it is there at all."""
        at = self.slots[slot(pair)]
        search = np.flatnonzero(at == SHARED)
        at[search] = np.searchsorted(self.pairs, pair[search])
        return at


def slot(pair: np.ndarray) -> np.ndarray:
    return (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).view(np.int64)


def segment(unit: str, pieces: Pieces, dropout: float, key: int) -> list[int]:
    """Piece ids of one word with the spaces before it."""
    score_of, ids = pieces.scores.get, pieces.ids
    # a text's own SPACE characters must not turn into spaces: no piece begins with a null
    parts = [*unit.replace(SPACE, "\0").replace(" ", SPACE), "\0"]
    n, below = len(unit), int(dropout * (1 << 32))
    after, before = list(range(1, n + 2)), list(range(-1, n))
    agenda = [(score, i, p) for i, p in enumerate(map(add, parts, parts[1:])) if (score := score_of(p)) is not None]
    heapq.heapify(agenda)
    while agenda:
        _, i, piece = heapq.heappop(agenda)
        j = after[i]
        if parts[i] is None or j > n or parts[j] is None or parts[i] + parts[j] != piece:
            continue  # a merge nearby came first
        if below and ((key ^ ids[piece] * 0x9E3779B1 ^ i * 0x85EBCA77) * 0xC2B2AE3D >> 16 & 0xFFFFFFFF) < below:
            continue
        parts[i], parts[j] = piece, None
        after[i] = k = after[j]
        before[k] = i
        if (score := score_of(p := piece + parts[k])) is not None:
            heapq.heappush(agenda, (score, i, p))
        if i and (score := score_of(p := parts[h := before[i]] + piece)) is not None:
            heapq.heappush(agenda, (score, h, p))
    out = []
    for i, part in enumerate(parts[:-1]):
        if part is not None:
            out += (ids[part],) if part in ids else [pieces.bytes[b] for b in unit[i].encode()]
    return out


def merge_hash(piece: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (piece * 0x9E3779B1 ^ place * 0x85EBCA77).view(np.uint64)


def skipped(keys: np.ndarray, merges: np.ndarray, below: int) -> np.ndarray:
    """Whether dropout skips each merge, as in ``segment``."""
    return ((keys ^ merges) * np.uint64(0xC2B2AE3D) >> np.uint64(16) & np.uint64(0xFFFFFFFF)) < below


def segment_all(units: list[str], pieces: Pieces, dropout: float, key: int | np.ndarray,
                made: list[tuple[np.ndarray, np.ndarray]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """What ``segment`` gives for each unit: all ids in a row, and how many each unit has; ``key``
    may have one for each.

    In each turn, every word merges the best candidate on its agenda.  ``made`` receives the
    words that merged in a turn and the hashes of their merges without the key."""
    codes = np.frombuffer("\0".join([*units, ""]).encode("utf-32-le"), np.uint32)  # a null ends each word
    lengths = np.fromiter(map(len, units), np.int64, len(units)) + 1
    starts = np.cumsum(lengths) - lengths
    places = np.arange(len(codes)) - np.repeat(starts, lengths)
    symbols, there = pieces.symbols[codes], np.ones(len(codes), bool)
    there[starts - 1] = False
    after, before = np.roll(np.arange(len(codes)), -1), np.arange(len(codes)) - 1
    none, below = np.iinfo(np.int64).max, int(dropout * (1 << 32))
    keys = np.repeat(np.broadcast_to(np.asarray(key, np.uint64), len(units)), lengths)
    agenda, merged = np.empty(len(codes), np.int64), np.empty(len(codes), np.int64)

    def offer(i: np.ndarray) -> None:
        """Put the pairs that begin at ``i`` on the agenda, but for those that dropout skips."""
        pair = symbols[i] << 21 | symbols[after[i]]
        at = pieces.find(pair)
        piece, good = pieces.merged[at], pieces.pairs[at] == pair
        if below:
            good &= ~skipped(keys[i], merge_hash(piece, places[i]), below)
        agenda[i], merged[i] = np.where(good, pieces.ranks[piece] << 32 | i, none), piece

    offer(np.arange(len(codes)))
    while len(i := (best := np.minimum.reduceat(agenda, starts))[best < none] & 0xFFFFFFFF):
        j = after[i]
        if made is not None:
            made.append((np.flatnonzero(best < none), merge_hash(merged[i], places[i])))
        symbols[i], there[j], agenda[j] = merged[i], False, none
        after[i] = after[j]
        before[after[j]] = i
        offer(i)
        offer(before[i])
    other = there & (symbols >= pieces.size)  # characters without a piece become bytes
    width = np.where(other, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), there)
    ids = np.repeat(symbols, width).astype(np.int32)
    ids[np.repeat(other, width)] = np.array(pieces.bytes, np.int32)[
        np.frombuffer(codes[other].tobytes().decode("utf-32-le").encode(), np.uint8)]
    return ids, np.add.reduceat(width, starts, dtype=np.int64)


class Known:
    """The usual pieces of the words met so far, and the merges that lead there.

    ``at`` numbers the words.  Word ``i`` has the pieces ``ids[starts[i]:starts[i + 1]]`` and the merges
    ``merges[ends[i]:ends[i + 1]]``, and ``sizes`` its characters."""

    def __init__(self):
        self.at: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)
        self.merges, self.ends, self.sizes = np.empty(0, np.uint64), np.zeros(1, np.int64), np.empty(0, np.uint8)

    def learn(self, units: set[str], pieces: Pieces) -> None:
        """Cut up new words.  When too many are known, all others are forgotten."""
        if len(self.at) > CACHED:
            self.__init__()
        new = sorted(units - self.at.keys(), key=len)
        ids, starts, merges, ends = [self.ids], [self.starts], [self.merges], [self.ends]
        self.at.update(zip(new, range(len(self.at), len(self.at) + len(new))))
        for start in range(0, len(new), TOGETHER):
            part, made = new[start:start + TOGETHER], [(np.empty(0, np.int64), np.empty(0, np.uint64))]
            cut, counts = segment_all(part, pieces, 0, 0, made)
            ids.append(cut)
            starts.append(starts[-1][-1] + np.cumsum(counts))
            words, hashes = map(np.concatenate, zip(*made))
            merges.append(hashes[np.argsort(words, kind="stable")])
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(words, minlength=len(part))))
        self.ids, self.starts, self.merges, self.ends = map(np.concatenate, (ids, starts, merges, ends))
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, new), np.uint8, len(new))])

    def lose(self, words: np.ndarray, keys: np.ndarray, below: int) -> np.ndarray:
        """The places in ``words`` of those that lose a merge under their key."""
        owner, merges = pick(self.merges, self.ends[words], self.ends[words + 1] - self.ends[words])
        return np.unique(owner[skipped(keys[owner], merges, below)])


def pick(pool: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``pool`` in a row, and for each value the slice that it is from."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, pool[np.arange(len(owner)) + (starts - np.cumsum(counts) + counts)[owner]]


def spell(texts: list[tuple[int, list[str]]], pieces: Pieces, known: Known, dropout: float) -> list[np.ndarray]:
    """The ids of each text, given as its key and its units."""
    flat = [u for _, units in texts for u in units]
    words = {*flat}
    far = {u for u in words if len(u) > KEPT}
    known.learn(words - far, pieces)
    at = np.fromiter(map(known.at.get, flat, repeat(-1)), np.int64, len(flat))
    text = np.repeat(np.arange(len(texts)), [len(units) for _, units in texts])
    keys, below = np.array([key for key, _ in texts], np.uint64)[text], int(dropout * (1 << 32))
    starts, counts = known.starts[at], known.starts[at + 1] - known.starts[at]
    pool, size = [known.ids], len(known.ids)
    near = np.flatnonzero(at >= 0)
    anew = near[known.lose(at[near], keys[near], below)] if below else near[:0]
    if len(anew):
        # a word that a text has twice is cut up once
        _, first, same = np.unique(text[anew] * len(known.at) + at[anew], return_index=True, return_inverse=True)
        order = np.argsort(known.sizes[at[anew[first]]], kind="stable")
        first, place = anew[first[order]], np.argsort(order)[same]
        sizes = []
        for start in range(0, len(first), TOGETHER):
            part = first[start:start + TOGETHER]
            ids, count = segment_all([flat[i] for i in part.tolist()], pieces, dropout, keys[part])
            pool.append(ids)
            sizes.append(count)
        sizes = np.concatenate(sizes)
        starts[anew], counts[anew] = (size + np.cumsum(sizes) - sizes)[place], sizes[place]
        size += sizes.sum()
    for i in np.flatnonzero(at < 0).tolist() if far else ():
        pool.append(np.array(segment(flat[i], pieces, dropout, int(keys[i])), np.int32))
        starts[i], counts[i] = size, len(pool[-1])
        size += len(pool[-1])
    owner, ids = pick(np.concatenate(pool), starts, counts)
    return np.split(ids, np.searchsorted(text[owner], np.arange(1, len(texts))))


def encode(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 42, key: str = "doc_id",
           text: str = "text", copy: str | None = None) -> DataFrame:
    """``key, ids`` for every row: the piece ids of the text.

    ``dropout`` is the share of merges that are skipped; 0 gives the model's usual pieces.
    Which ones follows from the seed, the row's key and, where rows repeat, the number of the
    repeat in the column ``copy``; a word that a text has twice is cut up alike there.  Null and
    empty texts have no pieces.  The file is read on the driver only."""
    if not 0 <= dropout < 1:
        raise ValueError("dropout must lie in [0, 1)")
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def groups(parts: list[str | None], texts: list[int], draws: list[int],
               first: list[bool]) -> Iterator[list[tuple[int, int, list[str]]]]:
        """Units of about ``HELD`` characters at a time, as ``(text, draw, units)``; a long text is in
        several groups."""
        group, held = [], 0
        for part, text, draw, begins in zip(parts, texts, draws, first):
            if not part:
                continue
            units = UNIT.findall(" " + part if begins else part)
            if group and group[-1][0] == text:
                group[-1][2].extend(units)
            else:
                group.append((text, draw, units))
            held += len(part)
            if held >= HELD:
                yield group
                group, held = [], 0
        if group:
            yield group

    def whole(names: pa.Array, found: list[list[np.ndarray]]) -> pa.RecordBatch:
        ids = [np.concatenate([np.empty(0, np.int32), *x]) for x in found]
        return pa.RecordBatch.from_arrays([names, pa.array(ids, pa.list_(pa.int32()))], [key, "ids"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last, found = Known(), [], []  # the last text may go on in the next batch
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            first = pc.fill_null(pc.equal(batch["at"], 0), True)
            names = pa.concat_arrays([*last, batch["id"].filter(first)])
            first = first.to_numpy(zero_copy_only=False)
            texts = np.cumsum(first) + len(found) - 1
            found += [[] for _ in range(len(names) - len(found))]
            draws = batch["draw"].to_numpy().view(np.uint64)
            for group in groups(batch["part"].to_pylist(), texts.tolist(), draws.tolist(), first.tolist()):
                for (text, *_), ids in zip(group, spell([x for _, *x in group], shared.value, known, dropout)):
                    found[text].append(ids)
            yield whole(names[:-1], found[:-1])
            last, found = [names[-1:]], found[-1:]
        if found:
            yield whole(*last, found)

    # Rows go to Python by number, not by size: parts keep what a task holds small, however long the texts are.
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(key, F.lit(seed), *[copy] * (copy is not None)).alias("draw"),
                       F.posexplode_outer(F.regexp_extract_all(no_null(text), F.lit(PART), F.lit(0))).alias("at", "part"))
    return rows.mapInArrow(work, f"`{key}` {rows.schema['id'].dataType.simpleString()}, ids array<int>")


def joined(spelled: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """The bytes that each list of ids spells, without the space that encoding puts first."""
    parts = spelled.take(ids.flatten())  # their bytes lie in a row, so a text is a slice of them
    ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0)))
    if not ends[-1]:
        return pa.array([b""] * len(ids), pa.binary())
    _, offsets, data = parts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[ends]
    return pc.binary_replace_slice(pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), data]), 0, 1, b"")


def decode(encoded: DataFrame, model_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key, ids, text`` for every row: the text that the piece ids spell.  Null ids spell
    the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(model_file).spelled)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(shared.value, pa.binary())
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            texts = joined(spelled, batch["ids"])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:  # ids that no text gave can spell broken characters
                texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["ids"], texts], [key, "ids", "text"])

    rows = encoded.select(F.col(key).alias("id"), F.col(ids).alias("ids"))
    return rows.mapInArrow(work, f"`{key}` {rows.schema['id'].dataType.simpleString()}, ids array<int>, text string")
