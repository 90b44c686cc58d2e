"""Find and collapse stretches in which a text repeats itself.

A run is a stretch of words that a period divides into at least ``LEAST`` equal parts, and that
can't be longer with that period.  Every run has a root that is a Lyndon word, and such roots are
found at each word by the next smaller suffix in one of two orders.  A root is extended in both
directions by longest common extensions: the depth of the common ancestor of two suffixes in a
suffix tree, and in that of the reversed words for the way back.

All but the first period of a run are words whose last occurrence is a period or less ago.  Only
stretches of such words that are long enough for a run, and the words just before them, get trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskwell.llm.common import no_null

LEAST = 4  # periods in a run
SHORTEST = 6  # words in a run
HELD = 1 << 20  # bytes of texts whose words are looked through together
RUNS = "array<struct<start long, length long, period long>>"


def suffix_tree(text: list[int]) -> tuple[dict[int, int], list[int], int]:
    """The tree of all suffixes of ``text``, whose last symbol must occur once, built from left
    to right (Ukkonen): ``child, size, width``.

    Node 0 is the root.  ``child`` has the nodes by ``parent * width + symbol``, the first symbol on
    the way to them, and ``size`` the number of symbols on it."""
    n, width = len(text), max(text) + 1
    child, first, last, link, nodes = {}, [0] * (2 * n), [n] * (2 * n), [0] * (2 * n), 1
    node = edge = length = waiting = 0  # the place reached, and the suffixes still to be put in
    last[0] = 0
    for i, symbol in enumerate(text):
        waiting += 1
        inner = 0  # an inner node that needs its suffix link
        while waiting:
            if not length:
                edge = i
            at = node * width + text[edge]
            below = child.get(at)
            if below is None:
                child[at], first[nodes] = nodes, i
                nodes += 1
                if inner:
                    link[inner], inner = node, 0
            else:
                start = first[below]
                if length >= (size := last[below] - start):
                    node, edge, length = below, edge + size, length - size
                    continue
                split = start + length
                if text[split] == symbol:
                    if inner:
                        link[inner] = node
                    length += 1
                    break
                child[at], first[nodes], last[nodes], first[below] = nodes, start, split, split
                child[nodes * width + text[split]] = below
                if inner:
                    link[inner] = nodes
                inner = nodes
                child[inner * width + symbol], first[nodes + 1] = nodes + 1, i
                nodes += 2
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length, edge = length - 1, i - waiting + 1
    return child, [b - a for a, b in zip(first[:nodes], last)], width


class Extensions:
    """Lengths of the longest common prefixes of suffixes of ``text``.

    A tour of the suffix tree meets the leaves in the order of their suffixes (``rank`` has their
    places).  Between two leaves, the depth of the shallowest node on the way is the length; minima over
    ranges of 1, 2, 4 ... steps answer each question at once."""

    def __init__(self, text: list[int]):
        text = [*text, 0]  # other symbols are larger
        child, size, width = suffix_tree(text)
        keys, nodes = np.fromiter(child, np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child))
        parents = np.zeros(len(size), np.int64)
        parents[nodes] = keys // width
        order = np.argsort(-keys)  # the last children first
        below = nodes[order].tolist()
        ends = np.searchsorted(-parents[nodes[order]], -np.arange(len(size) + 1), "right").tolist()
        parent, depth, stack, turn = parents.tolist(), [0] * len(size), [0], None
        suffixes, turns = [], []
        while stack:
            node = stack.pop()
            above = depth[parent[node]]
            if turn is None:
                turn = above
            depth[node] = above + size[node]
            a, b = ends[node + 1], ends[node]
            if a < b:
                stack += below[a:b]
            else:
                suffixes.append(len(text) - depth[node])
                turns.append(turn)
                turn = None
        self.rank = np.empty(len(text), np.int64)
        self.rank[suffixes] = np.arange(len(text))
        self.least = [np.array(turns[1:], np.int32)]
        while len(row := self.least[-1]) > (half := 1 << len(self.least) - 1):
            self.least.append(np.minimum(row[:-half], row[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how long the suffixes there agree."""
        a, b = np.sort([self.rank[a], self.rank[b]], 0)
        level = np.frexp(b - a)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << int(k))])
        return out


def next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one of smaller rank, or the end."""
    out, open_ = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            out[open_.pop()] = i
        open_.append(i)
    return out


def runs(words: np.ndarray, least: int = LEAST, shortest: int = SHORTEST) -> np.ndarray:
    """``start, length, period`` of the runs of some words, which are given as numbers."""
    n = len(words)
    symbols = (np.unique(words, return_inverse=True)[1] + 1).tolist()
    ahead, back = Extensions(symbols), Extensions(symbols[::-1])
    roots = np.array([(i, j) for rank in (ahead.rank, -ahead.rank) for i, j in enumerate(next_smaller(rank.tolist())) if j < n])
    if not len(roots):
        return np.empty((0, 3), np.int64)
    i, j = roots.T
    start = i - back.common(n - i, n - j)
    length = j + ahead.common(i, j) - start
    return np.unique(np.array([start, length, j - i]).T[length >= np.maximum(shortest, least * (j - i))], axis=0)


def dense(words: np.ndarray, starts: np.ndarray, least: int = LEAST, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """The stretches of all texts' words outside of which no run can lie.

    Texts begin at ``starts`` and have no numbers in common."""
    order = np.argsort(words, kind="stable")
    since = np.full(len(words), len(words))  # words since the last occurrence
    again = words[order[1:]] == words[order[:-1]]
    since[order[1:][again]] = (order[1:] - order[:-1])[again]
    edges, period = np.zeros(len(words) + 1, np.int64), 1
    longest = np.diff(np.append(starts, len(words))).max(initial=0)
    while (least - 1) * (period // 2 + 1) < longest:  # looks for periods of over half of ``period`` up to it
        near = np.flatnonzero(np.diff(np.concatenate([[False], since <= period, [False]])))
        a, b = near[::2], near[1::2]
        long = b - a >= max((least - 1) * (period // 2 + 1), shortest - period)
        a, b = a[long], b[long]
        np.add.at(edges, np.maximum(a - period, starts[np.searchsorted(starts, a, "right") - 1]), 1)
        np.add.at(edges, b, -1)
        period *= 2
    inside = np.cumsum(edges[:-1]) > 0
    firsts = np.zeros(len(words), bool)
    firsts[starts[starts < len(words)]] = True
    before = np.append(False, inside[:-1])
    begins, ends = np.flatnonzero(inside & (firsts | ~before)), np.flatnonzero(before & (firsts | ~inside))
    return list(zip(begins.tolist(), [*ends.tolist(), len(words)]))


def collapse(texts: list[bytes]) -> list[tuple[np.ndarray, bytes]]:
    """The runs of each text, and its words without those that repeat a period before."""
    split = [text.split() for text in texts]
    starts = np.cumsum([0, *map(len, split)])
    words = np.empty(starts[-1], np.int64)
    for own, a, b in zip(split, starts.tolist(), starts[1:].tolist()):
        words[a:b] = np.fromiter(map({}.setdefault, own, count(a)), np.int64, b - a)  # a word's first place
    found = [np.empty((0, 3), np.int64)]
    for a, b in dense(words, starts[:-1]):
        found.append(runs(words[a:b]) + (a, 0, 0))
    found = np.concatenate(found)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, found[:, 0] + found[:, 2], 1)
    np.add.at(repeats, found[:, 0] + found[:, 1], -1)
    dropped, edges = np.cumsum(repeats) > 0, np.searchsorted(found[:, 0], starts)
    out = []
    for own, a, i, j in zip(split, starts.tolist(), edges.tolist(), edges[1:].tolist()):
        if i < j:
            own = [w for w, drop in zip(own, dropped[a:a + len(own)].tolist()) if not drop]
        out.append((found[i:j] - (a, 0, 0), b" ".join(own)))
    return out


def collapse_repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, runs, collapsed`` for every row: the runs of the text as ``start, length, period`` in
    words, by start and then period, and its words without the repetitions, one space apart.

    Words are what ASCII white space parts.  Null and empty texts have no runs and collapse to
    the empty text.  Repeated rows get the same result each."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in _held(batch["text"]):
                found = collapse(batch["text"][at.start:at.stop].to_pylist())
                parts = np.concatenate([r for r, _ in found]).T
                ends = np.cumsum([0, *[len(r) for r, _ in found]])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(p, pa.int64()) for p in parts], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([batch["id"][at.start:at.stop], lists, pa.array(
                    [t.decode("utf-8", "replace") for _, t in found], pa.string())], [key, "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("id"), no_null(text).cast("binary").alias("text"))
    return rows.mapInArrow(work, f"`{key}` {rows.schema['id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def _held(texts: pa.Array) -> Iterator[range]:
    """Rows whose texts have about ``HELD`` bytes together."""
    turn = np.cumsum([len(t.as_buffer()) for t in texts]) // HELD
    edges = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), len(texts)]
    return (range(a, b) for a, b in zip(edges, edges[1:]) if a < b)
