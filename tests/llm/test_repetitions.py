"""Runs against a search through all periods, on short texts of few different words."""

from __future__ import annotations

import random

import numpy as np

from maskwell.llm import repetitions


def plain_runs(words):
    """Every run, found by comparing the words with themselves at each distance."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)  # a multiple of the period gives the same stretch
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_rest(words, found):
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def drawn(draw):
    """Invented words with repetitions of all kinds, some nested or overlapping."""
    words, letters = [], "abcde"[:draw.choice([1, 2, 3, 5])]
    for _ in range(draw.randrange(6)):
        root = draw.choices(letters, k=draw.randrange(1, 9)) * draw.choice([1, 1, 2])
        words += root * draw.randrange(1, 8) + draw.choices("abcdexyz", k=draw.randrange(3))
    return words


def test_equals_search_through_all_periods():
    for seed in range(200):
        draw = random.Random(seed)
        texts = [drawn(draw) for _ in range(8)]
        for words, (found, rest) in zip(texts, repetitions.collapse([" ".join(w).encode() for w in texts])):
            plain = plain_runs(words)
            assert [tuple(r) for r in found.tolist()] == plain
            assert rest.decode() == plain_rest(words, plain)


def test_common_extensions():
    draw = random.Random(1)
    text = draw.choices([1, 2], k=300)
    lengths = repetitions.Extensions(text)
    pairs = [draw.sample(range(301), 2) for _ in range(2000)]
    plain = [next((k for k in range(301) if text[a + k:a + k + 1] != text[b + k:b + k + 1] or a + k >= 300 or b + k >= 300))
             for a, b in pairs]
    assert lengths.common(*np.array(pairs).T).tolist() == plain


def test_documents(spark):
    """Null, empty, repeated and very long texts, and a column of the result's name."""
    texts = [None, "", " \n\t", "é é é é é é", "a b\tc\x0bd\x1c e", "same same same same same same x"] + ["one two " * 40_000] * 2
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in repetitions.collapse_repetitions(docs).collect()}
    long = ([(0, 80_000, 2)], "one two")
    assert got == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(0, 6, 1)], "é"), 4: ([], "a b c d\x1c e"),
                   5: ([(0, 6, 1)], "same x"), 6: long, 7: long}
    assert repetitions.collapse_repetitions(docs.limit(0)).count() == 0
