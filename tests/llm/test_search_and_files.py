"""Token files, ranked search and hard negatives against brute force, on small tables with odd rows.

All texts and vectors below are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderscope.llm import best, byte_pairs, hard_negatives, ranked_search, simple8b, token_files
from orderscope.llm.token_counts import tokenizer_json

rng = random.Random(11)
SCHEMA = "doc_id long, text string, id string, score double, part string, item_id long"
WORDS = ["".join(rng.choices("abcdeéghilmnorstu漢", k=rng.randint(1, 7))) for _ in range(300)]
ODD = [(90, None), (91, ""), (92, " \n\n  "), (None, "a text without an id"), (93, "x" * 70_000), (93, "x" * 70_000),
       (94, "it's  two   blanks \n and <|endoftext|> inside \r\n")]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "i", 0.5, "p", 7) for i, t in texts], SCHEMA)


def prose(n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n", " "]) for _ in range(n))


@pytest.fixture(scope="module")
def bpe_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_numbers_survive_packing():
    numbers = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 3000):
        for top in (2, 40, 50_257, 1 << 31, 1 << 59, 1 << 63):
            ids = numbers.integers(0, top, n, dtype=np.uint64)
            if n > 100:
                ids[::17], ids[50:53] = 0, [2**60 - 1, 2**60, 2**64 - 1]
            packed = simple8b.pack(ids)
            assert (simple8b.unpack(packed) == ids).all()
            # Any block can be read without the others.
            if len(packed.blocks) > 2:
                part = slice(*packed.blocks[1:3])
                alone = simple8b.Packed(simple8b.BLOCK, packed.words[part], np.zeros(1, np.int64), packed.escaped)
                assert (simple8b.unpack(alone) == ids[simple8b.BLOCK:2 * simple8b.BLOCK]).all()
    assert len(simple8b.pack(np.ones(6000, np.uint64)).words) < 130


def test_fast_encoding_equals_the_library(bpe_file):
    encoder, library = byte_pairs.ByteEncoder(tokenizer_json(bpe_file)), Tokenizer.from_file(bpe_file)
    texts = [t for _, t in ODD if t] + [prose(60) for _ in range(200)] + ["".join(rng.choices(" \n\t'sd1é。 <|", k=40)) for _ in range(500)]
    assert encoder.fast is not None
    assert all(encoder.encode(t) == library.encode(t, add_special_tokens=False).ids for t in texts)
    other = byte_pairs.ByteEncoder(tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    assert other.fast is None and other.encode("Two words") == other.library.encode("Two words", add_special_tokens=False).ids


def test_token_files_give_every_document_back(spark, bpe_file, tmp_path):
    docs = [(k, prose(rng.randint(0, 90))) for k in rng.sample(range(100, 1000), 300)] + ODD
    token_files.write_tokens(table(spark, docs).repartition(7), bpe_file, str(tmp_path / "tokens"), end_id=2)
    out = token_files.read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    library, place = Tokenizer.from_file(bpe_file), 0
    assert [r.doc_id for r in out] == sorted((i for i, _ in docs), key=lambda i: -1 if i is None else i)
    texts = {i: t or "" for i, t in docs}
    for r in out:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 2] and r.start == place
        place += len(ids)
    token_files.write_tokens(table(spark, []), bpe_file, str(tmp_path / "none"), end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_best_keeps_the_highest_and_smaller_ids():
    numbers = np.random.default_rng(2)
    query, score, ids = numbers.integers(0, 5, 4000), numbers.integers(-9, 60, 4000), numbers.permutation(4000)
    held = best.Best(6, 7)
    for part in np.array_split(np.arange(4000), 13):
        held.offer(query[part], score[part], ids[part])
    want = {(q, i, s) for q in range(5) for s, i in
            ((-s, i) for s, i in sorted((-s, i) for q2, s, i in zip(query.tolist(), score.tolist(), ids.tolist()) if q2 == q)[:7])}
    assert set(zip(*(x.tolist() for x in held.rows()))) == want


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranking(docs, items, k):
    terms = {i: Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t))) for i, t in docs if t and TERM.search(t)}
    n, length, held = len(terms), sum(sum(c.values()) for c in terms.values()), Counter(t for c in terms.values() for t in c)
    for item_id, text in items:
        found = []
        for doc, count in terms.items():
            norm = 10 + 90 * sum(count.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * norm))
                        for t in set(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))) if count[t])
            if score and doc is not None:
                found.append((-score, doc))
        yield from ((item_id, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1))


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    texts = [prose(rng.randint(1, 60)) for _ in range(200)]
    docs = [*enumerate(texts), *((500 + k, texts[k]) for k in range(30)), (90_000, None), (90_001, ""), (None, texts[3]), (90_002, "x" * 70_000)]
    items = [(k, prose(rng.randint(1, 25)).upper()) for k in range(40)] + [(77, None), (78, "..."), (79, "unseen-term"), (None, texts[5])]
    want = sorted(ranking(docs, items, 6), key=str)
    schema = "item_id long, text string, doc_id string"
    wanted = spark.createDataFrame([(i, t, "d") for i, t in items + items[:3]], schema)
    for block, cells in ((2000, ranked_search.CELLS), (9, 50)):
        monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
        monkeypatch.setattr(ranked_search, "CELLS", cells)
        out = ranked_search.best_documents(table(spark, docs).repartition(5), wanted, 6).collect()
        assert sorted(map(tuple, out), key=str) == want
    assert ranked_search.best_documents(table(spark, []), wanted, 6).count() == 0
    assert ranked_search.best_documents(table(spark, docs), wanted.limit(0), 6).count() == 0


@pytest.mark.parametrize("shift", [0.0, 0.4])
def test_hard_negatives_match_brute_force(spark, monkeypatch, shift):
    numbers = np.random.default_rng(3)
    vectors = numbers.normal(shift, 1, (260, 19)).round(2)
    vectors[40:60] = vectors[20:40]  # equal scores
    labels = numbers.integers(0, 3, 260).tolist()
    rows = [(k, v.tolist(), label, "x") for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(300, None, 1, "x"), (301, [float("nan")] * 19, 1, "x"), (302, [None] * 19, 1, "x"), (303, vectors[0].tolist(), None, "x"),
           (None, vectors[0].tolist(), 1, "x"), (304, [], 1, "x"), (305, [1.0, 2.0], 1, "x"), (310, [1.0, 2.0], 9, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label long, id string").repartition(4)
    whole = {k: np.floor(16 * np.array(v)).astype(int) for k, v, _, _ in rows}
    want = set()
    for a in range(0, 260, 10):
        order = sorted((x for x in whole if x != a), key=lambda x: (-int(whole[a] @ whole[x]), x))
        for p in [x for x in order if labels[x] == labels[a]][:3]:
            top = int(whole[a] @ whole[p])
            near = [x for x in order if labels[x] != labels[a] and 80 * top <= 100 * int(whole[a] @ whole[x]) <= 100 * top][:4]
            want |= {(a, p, rank, x, top, int(whole[a] @ whole[x])) for rank, x in enumerate(near, 1)}
    for block in (2048, 7):
        monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
        out = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4, scale=16).collect()
        assert len(out) == len(want) and {tuple(r) for r in out} == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_segments_lose_no_pair_above_the_threshold():
    numbers = np.random.default_rng(4)
    anchors, rows = (np.floor(numbers.normal(0, 1, (n, 30)) * numbers.uniform(1, 60, 30)).astype(np.int64) for n in (40, 300))
    scores = rows @ anchors.T
    low = np.sort(scores, axis=0)[-numbers.integers(1, 40, 40), np.arange(40)]
    index = hard_negatives.SegmentIndex(anchors, low, float(np.sqrt((rows ** 2).sum(axis=1)).max()))
    found = set(zip(*(x.tolist() for x in index.candidates(rows, low))))
    assert set(zip(*(x.tolist() for x in np.nonzero(scores >= low)))) <= found
    assert any(len(indexed) < 40 for indexed in index.lists) and len(found) < 0.5 * scores.size
