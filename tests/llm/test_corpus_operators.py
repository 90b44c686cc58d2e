"""Corpus operators against brute force, round trips and held-out labels, on small invented rows:
null and empty texts, copies, repeated rows, ties, a very long text and a clashing extra column."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor

from maskwell.llm import (components, fingerprints, jobs, language_model, line_rules, mixing, quality_neighbours,
                          quotations, sentencepiece_dropout, sharding, simhash, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


BASE = words(0, 120)
TEXTS = [None, "", " \n\t", "one", BASE, BASE, BASE.upper(), BASE + " extra", "a▁b  c\n\n d\t", "héllo ß 日本語 \0 x",
         words(1, 20_000), *[words(i, 60) for i in range(2, 12)]]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 0, "x", "y") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shards_are_gapless_and_grow_into_the_new_one_only(docs, none):
    got = by_id(sharding.shard_documents(docs, [1.0] * 4))
    for shard in range(4):
        slots = sorted(r["slot"] for r in got.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in got.values())
    assert all(r["text_crc32"] == zlib.crc32((TEXTS[i] or "").encode()) for i, r in got.items())
    assert all(r["size"] == len((TEXTS[i] or "").encode()) + 8 for i, r in got.items())
    assert sharding.shard_documents(none, [1.0]).count() == 0


def test_weighted_shards_fill_by_weight(spark):
    ids = spark.range(20_000)
    shares = Counter(r[0] for r in ids.select(sharding.rendezvous(ids["id"], [3.0, 1.0])).collect())
    assert abs(shares[0] / 20_000 - 0.75) < 0.02


def test_fingerprints_tell_edits_from_other_texts(docs, none):
    got = by_id(fingerprints.fingerprint_edits(docs))
    assert len(got) == len(TEXTS)
    assert got[4]["fingerprint"] == got[5]["fingerprint"] != got[6]["fingerprint"]
    assert got[5]["near_next"] == 1.0
    assert all(got[i]["near_edited"] > got[i]["near_next"] for i in range(11, len(TEXTS)))
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_fingerprints_depend_on_order(spark):
    halves = BASE.split(" ")
    turned = " ".join(halves[60:] + halves[:60])
    df = spark.createDataFrame([(BASE, turned)], "a string, b string")
    near = df.select(fingerprints.likeness(fingerprints.sketch(df["a"]), fingerprints.sketch(df["b"]))).first()[0]
    assert 0.2 < near < 0.9


def test_fingerprints_of_short_texts_depend_on_order(spark):
    texts = [words(i, 30).split(" ") for i in range(20)]
    df = spark.createDataFrame([(" ".join(t), " ".join(t[15:] + t[:15])) for t in texts], "a string, b string")
    near = df.select(fingerprints.likeness(fingerprints.sketch(df["a"]), fingerprints.sketch(df["b"]))).collect()
    assert 0.2 < sum(r[0] for r in near) / len(near) < 0.55


def test_quality_votes_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scores = jobs.quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = scores.join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    assert sum(p == q for p, q in got) / len(got) > 0.9


def test_quality_votes_on_texts_without_terms(spark, docs, none):
    labels = spark.createDataFrame([(4, 1), (8, 0), (None, 1), (99, 0), (5, None)], "doc_id long, quality int")
    model = quality_neighbours.fit(docs, labels)
    got = [r[0] for r in docs.select(quality_neighbours.score(model, docs["text"])).collect()]
    assert got[0] == got[1] == 0.5 and all(0 <= x <= 1 for x in got) and got[5] > 0.9
    assert none.select(quality_neighbours.score(model, none["text"])).count() == 0
    with pytest.raises(ValueError):
        quality_neighbours.fit(none, labels)


def test_archives_return_every_page(spark, tmp_path):
    pages = [(1, "u\r\nx", "same"), (2, None, "same"), (3, "v", None), (4, "v", ""), (None, "w", "same"), (5, "w", "é" * 999)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.read_archive(warc.write_archive(df, f"file://{tmp_path}/a")).collect()}
    assert {k: r["refers_to"] for k, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, None: 2, 5: None}
    assert got[1]["payload_digest"] == got[2]["payload_digest"] and got[1]["payload_bytes"] == 4
    assert got[5]["payload"] == ("é" * 999).encode() and got[4]["payload_bytes"] == 0
    assert warc.archive(df.limit(0)).count() == 0


def test_archive_frames_open_alone(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME", 100)
    bundle = warc.Bundle(f"file://{tmp_path}/b/x.warc.zst", 0)
    places = [bundle.add(bytes([i]) * 60) for i in range(5)]
    bundle.close()
    frames = warc.read_frames(f"file://{tmp_path}/b/x.warc.zst")
    assert [frames(f)[at:at + 60] for f, at in places] == [bytes([i]) * 60 for i in range(5)]
    assert places[-1] == (4, 0) and os.listdir(tmp_path / "b") == ["x.warc.zst"]


def test_word_statistics():
    text = "a b c a b c d#\n\na b c a b c d#\nx".encode()
    assert line_rules.statistics(text) == (15, 17, 2, 1, 14)
    assert line_rules.statistics(b"") == (0, 0, 0, 0, 0)
    assert line_rules.statistics("é \x85".encode()) == (2, 2, 0, 0, 0)


def test_lines_that_a_host_repeats_are_removed(spark):
    notice = "All Rights Reserved 2024, by us!"
    texts = [(i, f"{words(i, 60)}\n{notice if i % 2 else notice.lower()}", "h") for i in range(40)]
    texts += [(100, "\n".join([words(7, 5), *[notice] * 20]), "h"), (101, f"{words(5, 60)}\n{notice}", None)]
    got = by_id(line_rules.apply_rules(spark.createDataFrame(texts, "doc_id long, text string, source string")))
    assert all(got[i]["kept"] and got[i]["cleaned"] == words(i, 60) for i in range(40))
    assert not got[100]["kept"]
    assert got[101]["kept"] and notice in got[101]["cleaned"]


def test_lines_of_a_large_host_are_removed(spark):
    notice = "All rights reserved by us"
    texts = [(i, f"{words(i, 60)}\n{i} {i} {i}" + f"\n{notice}" * (i < 30), "h") for i in range(1000)]
    got = by_id(line_rules.apply_rules(spark.createDataFrame(texts, "doc_id long, text string, source string")))
    assert all(got[i]["cleaned"] == f"{words(i, 60)}\n{i} {i} {i}" for i in range(1000))


def test_short_lines_that_many_documents_share_are_removed(spark):
    texts = [(i, f"Home\n{words(i, 60)}\nContact us\n版权所有\n{i}" + "\nYes" * (i < 25), "h") for i in range(300)]
    got = by_id(line_rules.apply_rules(spark.createDataFrame(texts, "doc_id long, text string, source string")))
    assert all(got[i]["cleaned"] == f"{words(i, 60)}\n{i}" + "\nYes" * (i < 25) for i in range(300))


def test_quotations_lead_to_the_message_that_wrote_them(spark):
    # made-up mail thread
    mails = [(1, 0, "First point.\n\nSecond point."), (1, 1, "> first   POINT\n\nYes."), (1, 2, "> Second\n> point\nNo."),
             (1, 3, ">> first point.\n> Yes.\n\nThanks."), (1, 4, "> never said\nHm."), (2, 1, "> Yes.\nOther."),
             (None, 1, "> Yes."), (3, 0, None)]
    got = {(r[0], r[1]): r for r in quotations.link_quotations(
        spark.createDataFrame(mails, "conv_id long, turn long, text string")).collect()}
    assert {k: r["reply_to"] for k, r in got.items()} == {
        (1, 0): None, (1, 1): 0, (1, 2): 0, (1, 3): 1, (1, 4): None, (2, 1): None, (None, 1): None, (3, 0): None}
    assert [got[1, t]["level"] for t in range(5)] == [0, 1, 1, 2, 0]
    assert got[1, 3]["thread"] == 0 and got[1, 3]["text"] == "Thanks."
    assert got[1, 0]["text"] == "First point.\n\nSecond point." and got[3, 0]["text"] == ""


def test_quoted_parts_of_a_paragraph_lead_to_it(spark):
    # made-up mail thread
    mails = [(1, 0, "We meet on Monday. Bring the\nplans along. Lunch is at noon."), (1, 1, "> Bring the plans along.\n\nI will."),
             (1, 2, "> plans along. Lunch is at noon.\nFine."), (1, 3, "> I will.\nThanks."), (1, 4, "> Never said.\nHm.")]
    got = quotations.link_quotations(spark.createDataFrame(mails, "conv_id long, turn long, text string")).collect()
    assert {r["turn"]: r["reply_to"] for r in got} == {0: None, 1: 0, 2: 0, 3: 1, 4: None}


def test_common_phrases_lead_to_the_latest_or_the_most_quoted_message(spark):
    # made-up messages
    mails = [(1, 0, "Thanks a lot."), (1, 1, "The plan is here. Thanks a lot."), (1, 2, "Thanks a lot."), (1, 3, "> Thanks a lot.\nSure."),
             (1, 4, "> The plan is here. Thanks a lot.\nSeen."), (1, 5, 'You wrote: "The plan is here." Where?'),
             (1, 6, "Here.\n\nEarlier message:\n> > The plan is here.\n> \n> Where?"), (1, 7, "> THE PLAN IS...\nGood.")]
    got = quotations.link_quotations(spark.createDataFrame(mails, "conv_id long, turn long, text string")).collect()
    assert {r["turn"]: r["reply_to"] for r in got} == {0: None, 1: None, 2: None, 3: 2, 4: 1, 5: 1, 6: 5, 7: 1}
    assert {r["turn"]: r["text"] for r in got}[5] == "Where?" and {r["turn"]: r["text"] for r in got}[6] == "Here."


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(quotations, "BLOCK", 4)
    rng = np.random.default_rng(3)
    said = ["Yes.", "No.", "Fine.", "See you.", "Thank you.", "All right.", "Not at all."]  # made up
    turns = [(c, t, [(int(rng.integers(0, 3)), said[rng.integers(0, 7)]) for _ in range(3)]) for c in range(3) for t in range(30)]
    want = {}
    for c, t, parts in turns:
        votes = {}
        for level, x in {p for p in parts if p[0]}:
            writers = [u for d, u, other in turns if d == c and u < t and (0, x) in other]
            if writers:
                votes.setdefault(max(writers), []).append((level, len(x)))
        want[c, t] = max(((-min(v)[0], sum(n for _, n in v), u) for u, v in votes.items()), default=(None,))[-1]
    rows = [(c, t, "\n\n".join("> " * level + x for level, x in parts)) for c, t, parts in turns]
    got = quotations.link_quotations(spark.createDataFrame(rows + rows[:5], "conv_id long, turn long, text string")).collect()
    assert len(got) == 95 and {(r["conv_id"], r["turn"]): r["reply_to"] for r in got} == want


def test_documents_without_a_key_do_not_disturb_the_others(spark):
    texts = [(1, "aaaa"), (2, "bbbb"), (3, "cccc"), (None, "dddd"), (None, None)]
    rows = fingerprints.fingerprint_edits(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted((r["doc_id"] or 0, r["edited_sha256"]) for r in rows) == sorted(
        [(1, sha("aacc")), (2, sha("bbaa")), (3, sha("ccbb")), (0, sha("ddcc")), (0, sha(""))])
    assert all(r["near_next"] is not None for r in rows)


def test_records_have_what_the_format_requires():
    fields, payload = warc.read_record(warc.write_record(1, "u", b"x", "2024-01-01T00:00:00Z"))
    assert payload == b"x" and {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"} <= set(fields)


def test_language_scores(docs, none):
    got, learn = by_id(language_model.score_texts(docs, docs.where("doc_id < 15"))), TEXTS[:15]
    tokens = [(t or "").encode().lower().split() + [b""] for t in TEXTS]
    counts = Counter(w for t in tokens[:len(learn)] for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        assert got[i]["n_tokens"] == len(t) and got[i]["train_tokens"] == total
        assert got[i]["n_known"] == sum(counts[w] > 0 for w in t)
        want = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert got[i]["base_score"] == pytest.approx(want)
        assert got[i]["score"] < 0
    assert language_model.score_texts(none, docs).count() == 0
    assert by_id(language_model.score_texts(docs, none))[4]["n_known"] == 0


def test_class_probabilities_are_normalised():
    model = language_model.train(np.arange(5000), np.ones(5000, np.int64)).reshape(-1, language_model.CLASSES)
    assert np.allclose((10.0 ** model).sum(1), 1, atol=1e-3)


def test_mix_meets_targets(docs, none):
    got = by_id(mixing.mix(docs))
    assert all(r["size"] == len((TEXTS[i] or "").encode().split()) for i, r in got.items())
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got.values())
    goals = {r["source_size"]: r["target"] for r in got.values()}
    for size, target in goals.items():
        taken = sum(r["taken"] for r in got.values() if r["source_size"] == size)
        assert abs(taken - target) <= 2 * mixing.BLOCK
    assert mixing.mix(none).count() == 0


def test_apportionment():
    assert mixing.apportion([53, 24, 23], 7) == [3, 2, 2]
    assert mixing.apportion([], 3) == [] and mixing.apportion([0.0, 1.0], 2) == [0, 2]
    assert mixing.targets([100, 100, 10], [5, 2, 1], 1.5, 2) == pytest.approx([200, 95, 20])


def test_near_duplicates_equal_brute_force(docs, none):
    got = by_id(simhash.near_duplicates(docs, radius=2))

    def plain(text):
        w = (text or "").encode().lower().split()
        parts = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [plain(t) for t in TEXTS]
    assert [got[i]["fingerprint"] for i in range(len(TEXTS))] == [f"{p:016x}" for p in prints]
    names = list(range(len(TEXTS)))
    for _ in names:
        names = [min(names[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [got[i]["component_id"] for i in range(len(TEXTS))] == names
    assert simhash.near_duplicates(none).count() == 0


def test_tree_search_links_what_is_near(monkeypatch):
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 12, 300).astype(np.uint64))
    labels = simhash.link(values, len(values), 1)
    names = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 1
    for _ in values:
        names = np.array([names[row].min() for row in near])
    assert len(set(zip(labels, names))) == len(set(labels)) == len(set(names))


def test_large_buckets_are_cut_into_trees(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE", 10)
    chain = [(1 << i) - 1 for i in range(40)]
    df = spark.createDataFrame([(v,) for v in chain], "fingerprint long")
    got = components.components(simhash.near_links(df, 2)).collect()
    assert {r["component"] for r in got} == {0} and {r["node"] for r in got} == set(chain)


def test_pieces_spell_the_text(docs, none, monkeypatch):
    monkeypatch.setattr(sentencepiece_dropout, "HELD", 1000)  # so that the long text is cut up in parts
    model = SentencePieceProcessor(model_file=jobs.piece_model())
    plain = by_id(sentencepiece_dropout.encode(docs, jobs.piece_model(), dropout=0))
    assert all(plain[i]["ids"] == model.encode(t or "") for i, t in enumerate(TEXTS) if "▁" not in (t or ""))
    varied = sentencepiece_dropout.encode(docs, jobs.piece_model(), dropout=0.3)
    assert [r["text"] for r in by_id(sentencepiece_dropout.decode(varied, jobs.piece_model())).values()] == [
        t or "" for t in TEXTS]
    again, other = (by_id(sentencepiece_dropout.encode(docs, jobs.piece_model(), 0.3, seed=s)) for s in (42, 43))
    assert by_id(varied) == again != other
    assert len(again[10]["ids"]) > len(plain[10]["ids"])
    assert sentencepiece_dropout.encode(none, jobs.piece_model()).count() == 0


@pytest.mark.parametrize("dropout", [0, 0.3])
def test_words_cut_up_together_or_alone(dropout):
    pieces = sentencepiece_dropout.Pieces(jobs.piece_model())
    units = [" the", " unbelievable", "\n", "   ", " a▁b", "\0", " héllo", "日本語", " 🙂é🙂", " " + "abc" * 20]
    alone = [sentencepiece_dropout.segment(u, pieces, dropout, 12345678901234567890) for u in units]
    together = sentencepiece_dropout.segment_all(units, pieces, dropout, 12345678901234567890)
    assert [x.tolist() for x in np.split(together[0], np.cumsum(together[1])[:-1])] == alone


def test_every_text_has_spellings_of_its_own(spark):
    text = "the unbelievable international understanding cat"
    df = spark.createDataFrame([(i, text, c) for i in range(100) for c in (1, 2)], "doc_id long, text string, copy int")
    pieces = sentencepiece_dropout.Pieces(jobs.piece_model())
    got = sentencepiece_dropout.encode(df, jobs.piece_model(), 0.2, copy="copy").collect()
    draws = [r[0] % (1 << 64) for r in df.selectExpr("xxhash64(doc_id, 42, copy)").collect()]
    units = sentencepiece_dropout.UNIT.findall(" " + text)
    want = [[sentencepiece_dropout.segment(u, pieces, 0.2, draw) for u in units] for draw in draws]
    assert [r["ids"] for r in got] == [sum(w, []) for w in want]
    assert all(len({tuple(w[i]) for w in want}) > 4 for i in (1, 2, 3))
    assert sum(a["ids"] != b["ids"] for a, b in zip(got[::2], got[1::2])) > 80


def test_filters_do_not_repeat_the_statistics(docs, capsys):
    line_rules.apply_rules(docs).where("kept").select("doc_id", "cleaned").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_encoding_takes_long_texts_in_parts(spark, monkeypatch):
    long = words(3, 2000)
    texts = [long, "", long + " " * 1500 + "end", None, "x" * 1000 + " y", "🙂 \n" * 700]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    given, apply = [], type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", lambda rows, *args: given.append(rows) or apply(rows, *args))
    monkeypatch.setattr(sentencepiece_dropout, "ROWS", 3)  # so that a text goes on in the next batch
    got = sentencepiece_dropout.encode(df, jobs.piece_model(), dropout=0).collect()
    model = SentencePieceProcessor(model_file=jobs.piece_model())
    assert [(r["doc_id"], r["ids"]) for r in got] == [(i, model.encode(t or "")) for i, t in enumerate(texts)]
    rows = given[0].collect()
    sizes = [len(value) for row in rows for value in row if isinstance(value, str)]
    assert max(sizes) < 3000 and sum(sizes) == sum(len(t or "") for t in texts)


def test_pairs_are_found_by_their_hash():
    pieces = sentencepiece_dropout.Pieces(jobs.piece_model())
    pairs = pieces.pairs[:-1]
    assert (pieces.find(pairs) == np.arange(len(pairs))).all()
    other = np.setdiff1d(pairs + 1, pairs)
    assert (pieces.pairs[pieces.find(other)] != other).all()


def test_any_ids_can_be_decoded(spark):
    piece = sentencepiece_dropout.Pieces(jobs.piece_model()).bytes
    rows = [(1, None), (2, []), (3, [piece[32], piece[0xC3], piece[65]]), (4, [piece[32], piece[66]])]  # 3 is broken on purpose
    for part, texts in ((rows, ["", "", "�A", "B"]), (rows[:2], ["", ""])):
        df = spark.createDataFrame(part, "doc_id long, ids array<int>").coalesce(1)
        assert [r["text"] for r in sentencepiece_dropout.decode(df, jobs.piece_model()).orderBy("doc_id").collect()] == texts


def test_votes_take_little_memory_at_a_time():
    draw = np.random.default_rng(1).random
    terms, latent, sample = quality_neighbours.TERMS + 1, quality_neighbours.LATENT, quality_neighbours.SAMPLE
    model = quality_neighbours.Model(draw(terms, np.float32), draw((terms, latent), np.float32),
                                     draw((sample, latent), np.float32), np.ones(sample, np.float32), 0.5)
    tracemalloc.start()
    quality_neighbours.votes(model, [b"some words"] * quality_neighbours.BLOCK)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16e6
