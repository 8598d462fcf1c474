"""Every document operator on small tables with odd rows: nulls, empty texts, repeats, clashing column names.

All texts and vectors below are made up for the tests.
"""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderscope.llm import (decontamination, edits, katz, near_copies, near_lines, pieces, quality, repeats, storage, text,
                            token_counts, toxicity, vectors)
from orderscope.llm.components import components

SCHEMA = "doc_id long, text string, row string, id string, version string, score double"
rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdeéghilmnorstu", k=rng.randint(2, 9))) for _ in range(3000)]


def prose(n, sentence=8):
    words = rng.choices(WORDS, k=n)
    return " ".join(w + "." if k % sentence == sentence - 1 else w for k, w in enumerate(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "r", "i", "v", 0.5) for i, t in texts], SCHEMA)


ODD = [(90, None), (91, ""), (92, " \n\n "), (None, "A text without an id, which is fine."), (93, "x" * 50_000), (93, "x" * 50_000)]


def test_edit_distance_matches_the_full_table():
    def full(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    for _ in range(3000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(2))
        limit = rng.randint(0, 5)
        assert edits.edits_within(a, b, limit) == (full(a, b) if full(a, b) <= limit else None)


def test_shared_passage_stays_only_where_it_comes_first(spark):
    passage = prose(60)
    docs = table(spark, [(k, f"{prose(40)} {passage} {prose(40)}") for k in (3, 1, 2)] + [(9, prose(80)), *ODD])
    out = {(r.row.doc_id, r.text) for r in repeats.remove_repeats(docs).collect()}
    texts = dict(out)
    assert passage in texts[1] and all(passage[60:-60] not in texts[k] for k in (2, 3))
    assert all(len(texts[k].split()) >= 70 for k in (2, 3))
    assert {(9, docs.where("doc_id = 9").first().text), *ODD} <= out


def test_shared_passage_is_found_at_any_offset_and_in_any_script(spark):
    plain = " ".join(rng.choices(WORDS, k=500))
    han, thai = ("".join(chr(rng.randint(*span)) for _ in range(400)) for span in ((0x4E00, 0x9FA5), (0x0E01, 0x0E2E)))
    han = "。".join(han[k:k + 25] for k in range(0, 400, 25))
    own = lambda n: " ".join(rng.choices(WORDS, k=n))
    passages = [plain, han, thai]
    docs = [(10 * k + copy, f"{own(n)} {p} {own(n)}") for k, p in enumerate(passages) for copy, n in enumerate((3, 11))]
    docs += [(50, "la " * 100), (51, own(300))]
    out = {r.row.doc_id: r.text for r in repeats.remove_repeats(table(spark, docs)).collect()}
    texts = dict(docs)
    for k, passage in enumerate(passages):
        assert out[10 * k] == texts[10 * k]
        left = len(out[10 * k + 1]) - (len(texts[10 * k + 1]) - len(passage))
        assert 0 <= left < 0.15 * len(passage) and passage[len(passage) // 3:-len(passage) // 3] not in out[10 * k + 1]
    assert out[50].split() == ["la"] * 20 and out[51] == texts[51]


def test_picked_runs_leave_no_repeated_window():
    """Any 39 words that two texts share hold a run that both have."""
    for _ in range(50):
        shared = rng.choices(WORDS, k=repeats.RUN_WORDS + repeats.WINDOW - 1)
        texts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 50)) + shared + rng.choices(WORDS, k=rng.randint(0, 50))) for _ in range(2)]
        doc, run, _, _ = repeats.runs(pa.array(texts))
        assert set(run[doc == 0].tolist()) & set(run[doc == 1].tolist())


def test_near_copies_share_a_class(spark):
    base = [prose(300) for _ in range(6)]
    rows = [(k, t) for k, t in enumerate(base)]
    for n, k in enumerate((0, 0, 0, 1), 10):
        words = base[k].split(" ")
        words[rng.randrange(300)] = "changed"
        rows.append((n, " ".join(words)))
    rows += [(20, base[2]), (21, base[3] + " " + base[4]), (22, ""), *ODD]
    out = near_copies.with_classes(table(spark, rows)).collect()
    classes = {r.row.doc_id: r["class"] for r in out}
    assert len(out) == len(rows)
    assert [classes[k] for k in (0, 10, 11, 12, 1, 13, 2, 20, 3, 21, 4, 5)] == [0, 0, 0, 0, 1, 1, 2, 2, 3, 21, 4, 5]
    assert classes[22] == classes[91] == 22
    kept = near_copies.keep_one_per_class(table(spark, rows))
    assert kept.columns == table(spark, rows).columns
    assert kept.count() == len({r.root for r in out})


def test_near_copies_read_texts_for_sketches_and_once_more(spark):
    """However many rounds of comparisons follow, the whole corpus is moved only once for them."""
    base = prose(200)
    docs = text.identified(table(spark, [(0, base), (1, base + " more"), *((k, prose(100)) for k in range(2, 20))]), "text", "doc_id")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert near_copies.near_copy_classes(docs.mapInArrow(counted, docs.schema)).count() == 2
    assert read.value == 2 * 20


def test_near_copies_shuffle_few_texts_without_a_group(spark, tmp_path):
    """Texts that are like no other are dropped where they're read, odd rows included."""
    base = prose(200)
    rows = [(0, base), (1, base + " more"), (1, base), *ODD, *((k, prose(100)) for k in range(2, 200))]
    table(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs = text.identified(spark.read.parquet(str(tmp_path / "docs")), "text", "doc_id")
    members = docs.where("id < 2").selectExpr("version % 2 key", "version", "2L count").distinct()
    before = {key: spark.conf.get(key) for key in storage.JOIN_FILTER}
    plans = []

    def planned(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return storage.written(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(near_copies, "written", planned)
        found = near_copies.grouped_texts(members, docs)
    assert sorted(r.text for r in found.collect()) == [base, base + " more"]
    assert "might_contain" in plans[-1]
    assert {key: spark.conf.get(key) for key in storage.JOIN_FILTER} == before


def test_groups_hold_all_texts_that_agree_in_a_row_or_in_two_neighbours(spark):
    own = random.Random(5)
    sketches = {k: [own.randrange(3) if k < 12 else 100 * k + row for row in range(near_copies.ROWS)] for k in range(15)}
    expected = {}
    for k, sketch in sketches.items():
        for row, value in enumerate(sketch):
            expected.setdefault((row, value), set()).add(k)
            expected.setdefault((row, value, sketch[(row + 1) % near_copies.ROWS]), set()).add(k)
    found = {}
    for r in near_copies.groups(spark.createDataFrame(list(sketches.items()), "version long, sketch array<long>")).collect():
        found.setdefault((r.key, r["count"]), []).append(r.version)
    assert all(len(group) == count for (_, count), group in found.items())
    assert sorted(map(sorted, found.values())) == sorted(sorted(group) for group in expected.values() if len(group) > 1)


def test_near_copies_with_repeated_ids_and_without_ids_or_texts(spark):
    base, other = prose(200), prose(200)
    rows = [(5, base), (5, base + " more"), (5, other), (5, other), (None, other + " more"), (None, None), (7, None), (8, ""), (9, "")]
    out = near_copies.with_classes(table(spark, rows)).collect()
    found = Counter((r.row.doc_id, r.row.text, r["class"], r.members) for r in out)
    assert found == Counter([(5, base, 5, 2), (5, base + " more", 5, 2), (5, other, 5, 3), (5, other, 5, 3), (None, other + " more", 5, 3),
                             (None, None, 7, 2), (7, None, 7, 2), (8, "", 8, 2), (9, "", 8, 2)])
    assert near_copies.keep_one_per_class(table(spark, rows)).count() == 4


def test_near_copies_on_a_common_template_share_a_class(spark):
    """Pages that are alike only by their template don't hide the copies among them."""
    template = rng.choices(WORDS, k=352)
    pages = [template + rng.choices(WORDS, k=48) for _ in range(150)]
    copies = []
    for page in pages:
        copy = list(page)
        for at in rng.sample(range(400), 4):
            copy[at] = "changed"
        copies.append(copy)
    rows = [(k, " ".join(words)) for k, words in enumerate(pages + copies)]
    classes = {r.row.doc_id: r["class"] for r in near_copies.with_classes(table(spark, rows)).collect()}
    assert classes == {k: k % 150 for k in range(300)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_lines_within_two_edits_are_repeats(spark):
    line = prose(12).replace("é", "e")  # an edit changes one byte
    variants = [line, line[:20] + "#" + line[20:], line[1:-1], "##" + line[2:], "####" + line[4:]]
    docs = table(spark, [(k, f"{prose(10)}\n{v}\n\nshort") for k, v in enumerate(variants)] + [(50, f"{line}\n{line}"), *ODD])
    out = {r.row.doc_id: r for r in near_lines.remove_repeated_lines(docs).collect()}
    assert [out[k].removed for k in (0, 1, 2, 3, 4, 50)] == [[], [1], [1], [1], [1], [0, 1]]
    assert out[50].text == "" and out[90].text is None and out[92].text == " \n\n "


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_near_lines_share_one_of_few_keys(edits):
    own = random.Random(edits)
    for _ in range(500):
        line = own.choices("abcdefgh", k=own.randint(35, 90))
        other = line.copy()
        for _ in range(edits):
            k = own.randrange(len(other))
            other[k:k + own.randint(0, 1)] = own.choices("xyz", k=own.randint(0, 1))
        keys, others = (set(near_lines.segment_keys(pa.array(["".join(x)]), edits)[0].tolist()) for x in (line, other))
        assert keys & others and len(keys) <= (edits + 1) ** 2


def test_language_model(spark):
    texts = [(k, prose(rng.randint(0, 60))) for k in range(60)] + ODD
    model, scored = katz.score_documents(table(spark, texts), F.col("doc_id") % 5 != 0)
    out = {(r.row.doc_id, r.n_tokens): r for r in scored.collect()}
    tokens = [(k, re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["</s>"]) for k, t in texts]
    counts = Counter(w for k, ws in tokens if k is None or k % 5 for w in ws)
    total, types = sum(counts.values()), len(counts)
    for k, ws in tokens:
        row = out[k, len(ws)]
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in ws)
        assert row.base_score == pytest.approx(want) and row.n_known == sum(w in counts for w in ws)
    assert (model.tokens, model.types) == (total, types)


def test_language_model_adds_up_to_one(spark):
    """After every class, the probabilities of all classes sum to one."""
    docs = table(spark, [(k, " ".join(rng.choices("a b c d e f".split(), k=9))) for k in range(30)]).select("text", F.lit(True).alias("train"))
    model, tables = katz.fit(docs)
    pairs = {}
    for r in tables.where("pairs is not null").collect():
        pairs |= dict(zip(np.frombuffer(r.pairs, np.uint32).tolist(), np.frombuffer(r["counts"], np.int64).tolist()))
    size = len(model.alone)
    for first in (katz.START, *range(katz.FIRST_OWN, size)):
        total = 0.0
        for code in (c for c in range(size) if c != katz.START):
            n = pairs.get(first << 16 | code, 0)
            total += n * model.discount[min(n, katz.DISCOUNTED)] / model.total[first] if 0 < n <= katz.DISCOUNTED else (
                n / model.total[first] if n else 10 ** (model.backoff[first] + model.alone[code]))
        assert total == pytest.approx(1)


def test_language_model_knows_pairs_of_rare_words(spark, monkeypatch):
    """Scores equal those from counting all pairs by hand, though few words have a class and counts lie in many partitions."""
    monkeypatch.setattr(katz, "OWN_CLASSES", 5)
    monkeypatch.setattr(katz, "PARTITION_TOKENS", 150)
    own = random.Random(4)
    words = [f"w{k}" for k in range(60)]
    texts = [(k, " ".join(own.choices(words, [1 / (j + 1) for j in range(60)], k=own.randint(0, 40)))) for k in range(80)] + [(81, "w1 new w59 newer new")]
    model, scored = katz.score_documents(table(spark, texts), F.col("doc_id") % 5 != 1)
    docs = {k: ["<s>", *t.split(), "</s>"] for k, t in texts}
    pairs = Counter(p for k, ws in docs.items() if k % 5 != 1 for p in zip(ws, ws[1:]))
    count = Counter()
    for (_, b), n in pairs.items():
        count[b] += n
    discount = katz.discounts([sum(n == r for n in pairs.values()) for r in range(1, katz.DISCOUNTED + 2)])
    alone = lambda w: (count[w] + 0.1) / (count.total() + 0.1 * (len(count) + 1))

    def chance(a, b):
        after = {y: n for (x, y), n in pairs.items() if x == a}
        kept = {y: n * (discount[n] if n <= katz.DISCOUNTED else 1) for y, n in after.items()}
        total = sum(after.values()) + (sum(kept.values()) >= sum(after.values()) - 1e-6)
        if not after:
            return alone(b)
        return kept[b] / total if b in kept else (1 - sum(kept.values()) / total) / (1 - sum(map(alone, after))) * alone(b)

    assert model.parts > 5
    for r in scored.collect():
        ws = docs[r.row.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip(ws, ws[1:])))


def test_pieces_match_the_library_and_give_texts_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, library = pieces.read_vocabulary(path), sentencepiece.SentencePieceProcessor(model_file=path)
    docs = table(spark, [(1, prose(50)), (2, "  Two  blanks,\ttabs\n\nand ☃ 漢字 "), *ODD])
    coded = pieces.encode(docs, vocabulary)
    for r in pieces.decode(coded.select("row.doc_id", F.col("row.text").alias("old"), "pieces"), vocabulary).collect():
        assert r.text == r.old and r.pieces == (None if r.old is None else library.encode(r.old))


def test_words_with_marks_are_encoded_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, library = pieces.Encoder(pieces.read_vocabulary(path)), sentencepiece.SentencePieceProcessor(model_file=path)
    words, marks = ["tiontiontion", "thereatandsh", "aaaaaaa", "éouaiaux", "x☃y"], ["***", "&&&", "%%%", "###", "$$$", "!?"]
    body = " ".join(word + mark for mark in marks for word in words)
    assert np.frombuffer(encoder.encode(body), np.int32).tolist() == library.encode(body)
    assert len(encoder) <= len(words) + len(marks)


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = table(spark, [(1, prose(80)), (2, "It's 3.14 <|endoftext|> A\x1cB C"), *ODD])
    for r in token_counts.count_tokens(docs, path).collect():
        assert r.n_tokens == len(library.encode(r.row.text or "", add_special_tokens=False).ids)
        assert r.n_bytes == len((r.row.text or "").encode())


def test_benchmark_passages(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([("a", item), ("b", "Short item!"), ("c", None), ("d", "")], "item_id string, text string")
    docs = table(spark, [(1, f"So, {item.upper()}; {prose(30)}"), (2, "one two three four five six seven eight nine"),
                         (3, "a short, item here"), (4, item), *ODD])
    found = {r.row.doc_id: (len(r.hits), r["items"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert [found[k] for k in (1, 2, 3, 4, 90, 91)] == [(12, ["a"]), (0, []), (2, ["b"]), (12, ["a"]), (0, []), (0, [])]
    clean = {r.doc_id: r.text for r in decontamination.remove_leaks(docs, items).collect()}
    assert 4 not in clean and "THREE" not in clean[1] and clean[2].startswith("one two") and clean[90] is None


def test_nearest_vectors(spark):
    random_vectors = np.random.default_rng(1).normal(size=(300, 8)).tolist()
    rows = [(k, v) for k, v in enumerate(random_vectors)] + [(300, random_vectors[7]), (301, None), (302, [1.0, None]),
                                                             (303, [float("nan")] * 8), (304, [1.0]), (None, random_vectors[1])]
    out = vectors.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5)
    whole = np.floor(np.array([*random_vectors, random_vectors[7]]) * 256).astype(int)
    for q in range(0, 301, 50):
        scores = whole @ whole[q]
        want = sorted((-int(s), k) for k, s in enumerate(scores) if k != q)[:5]
        assert [(-r.score, r.vec_id) for r in out.where(F.col("query_id") == q).orderBy("rank").collect()] == want


def test_classifiers_learn_from_labels(spark):
    texts = [(k, prose(60) + (" vileword" * (k % 7) if k % 4 == 0 and k % 7 else "")) for k in range(300)]
    texts += [(k, " ".join(rng.choices(["BUY!!", "NOW!!", "WIN!!"], k=40))) for k in range(300, 400)]
    docs = table(spark, texts + ODD)
    labels = spark.createDataFrame([(k, int(k < 300), int("vileword" in t)) for k, t in texts if k % 2 == 0], "doc_id long, quality int, toxic int")
    for label, fit, score in (("quality", quality.fit_quality, quality.score_quality), ("toxic", toxicity.fit_toxicity, toxicity.score_toxicity)):
        out = score(docs, fit(docs, labels)).collect()
        assert len(out) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in out)
        truth = {k: k < 300 if label == "quality" else "vileword" in t for k, t in texts}
        right = [(r.score >= 0.5) == truth[r.row.doc_id] for r in out if r.row.doc_id in truth]
        assert sum(right) >= 0.97 * len(right)


def test_label_model_learns_rates_without_labels(spark):
    """Rates that start far off come near the true ones, and ten copies of a voter count like one."""
    own = np.random.default_rng(5)
    toxic = own.random(6000) < 0.2
    on_toxic, on_clean = np.array([0.7, 0.5, 0.6, 0.8, 0.4]), np.array([0.02, 0.05, 0.1, 0.03, 0.01])
    fired = own.random((6000, 5)) < np.where(toxic[:, None], on_toxic, on_clean)
    fired = np.hstack([fired, np.repeat(fired[:, 2:3], 9, axis=1)])
    counts = Counter(toxicity.packed(fired).to_pylist())
    patterns = spark.createDataFrame([(bytearray(v), n) for v, n in counts.items()], "votes binary, n long")
    start = toxicity.LabelModel(0.4, np.full(14, 0.5), np.full(14, 0.15), np.eye(14))

    belief = start.posterior(fired.astype(float))
    sums = toxicity.vote_sums(patterns, start)
    both = np.hstack([np.ones((6000, 1)), fired])
    for found, weight in zip(sums, (belief, 1 - belief)):
        assert np.allclose(found, [[(both[:, a] * both[:, b] * weight).sum() for b in range(15)] for a in range(15)])

    model = toxicity.fit_label_model(patterns, start)
    assert model.together[2, 5:].min() > 0.9 and model.together[0, 1] == 0
    assert np.mean((model.posterior(fired.astype(float)) >= 0.5) == toxic) >= 0.95
    given, learned = np.abs(start.on_toxic - np.append(on_toxic, [0.6] * 9)), np.abs(model.on_toxic - np.append(on_toxic, [0.6] * 9))
    assert learned.mean() < given.mean()


def test_choosing_voters_takes_little_memory():
    """10,000 texts with 3,000 voters take 30 MB; choosing needs no number of four or eight bytes for each vote."""
    own = np.random.default_rng(5)
    toxic, fired = own.random(10_000) < 0.1, own.integers(0, 50, (10_000, 3_000), np.uint8) == 0
    fired[:, 7] = toxic
    tracemalloc.start()
    chosen = toxicity.choose_voters(fired, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chosen[0] == 7 and peak < 80e6


def test_empty_tables(spark):
    docs = table(spark, [])
    items, labels = docs.selectExpr("id item_id", "text"), docs.selectExpr("doc_id", "1 quality", "1 toxic")
    for out in (repeats.remove_repeats(docs), near_copies.with_classes(docs), near_lines.remove_repeated_lines(docs),
                katz.score_documents(docs, F.lit(True))[1], decontamination.remove_leaks(docs, items),
                quality.score_quality(docs, quality.fit_quality(docs, labels)),
                toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
                vectors.top_inner_products(docs.selectExpr("doc_id vec_id", "array(score) embedding"), F.lit(True), 5)):
        assert out.count() == 0


def test_near_copies_are_found_by_edits(spark):
    """At least 0.9 of all pairs that align with edits for 10 % of their words share a class, and no others do."""
    own = random.Random(9)
    texts, pairs = [], []
    for k in range(120):
        words = own.choices(WORDS, k=own.randint(60, 400))
        copy, share = list(words), own.choice([0.02, 0.05, 0.08, 0.14, 0.25])
        for at in sorted(own.sample(range(len(words)), int(share * len(words))), reverse=True):
            change = own.choice(["replace", "drop", "add"])
            copy[at:at + 1] = [] if change == "drop" else ["edit%d" % own.randrange(10**9)] + ([copy[at]] if change == "add" else [])
        edits_needed = edits.edits_within(words, copy, len(words))
        pairs.append(edits_needed <= 0.1 * max(len(words), len(copy)))
        texts += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(copy))]
    classes = {r.row.doc_id: r["class"] for r in near_copies.with_classes(table(spark, texts)).collect()}
    found = [classes[2 * k] == classes[2 * k + 1] for k in range(120)]
    assert sum(f and p for f, p in zip(found, pairs)) >= 0.9 * sum(pairs) > 50
    assert not any(f and not p for f, p in zip(found, pairs)) and len(set(classes.values())) == 240 - sum(found)


def test_language_model_leaves_no_shuffle_files_of_stored_counts(spark):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = [files.apply(k).getName() for k in range(files.size())]
        return {int(name.split("_")[1]) for name in names if name.startswith("shuffle_")}

    spark.range(9).groupBy("id").count().collect()
    last = max(shuffles())
    docs = spark.createDataFrame([("one two three two",), ("two three four",)], "text string").withColumn("train", F.lit(True))
    model, _ = katz.fit(docs)
    assert model.tokens == 9 and last in shuffles() and last + 1 not in shuffles()


def test_looking_at_many_words_takes_little_memory():
    texts = pa.array([prose(1_000)] * 1_000)
    tracemalloc.start()
    for part in text.slices(texts):
        quality.features(texts[part])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 45 << 20


def test_workers_give_back_free_memory_when_a_task_ends():
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    def wide(batches):
        yield from [pa.record_batch([["y" * 300_000]], names=["text"]) for _ in range(400)]

    before = resident()
    assert sum(1 for _ in text.giving_back(wide)(iter(()))) == 400
    assert resident() - before < 60
