"""Katz backoff language model: Good-Turing discounted bigrams over exactly normalised weights.

A word's probability after another is the discounted count of the two in the
training texts.  For words that never follow each other there, it backs off to
how often the second one occurs at all, times the weight that makes everything
that can follow the first one add up to one.

Every pair of words is counted, however rare.  What is known of the
``OWN_CLASSES`` most frequent words goes to every task, and pairs of two such
words are dealt into partitions by hash.  Any other pair lies with its rare
word; a pair of two rare words lies with both.  So one visit to the counts is
enough to score a document: its pairs travel there, packed per block of texts,
and only sums come back.

A text is its words, in lower case, and one end.  Null and empty texts are the
end alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm import text as words_of
from orderscope.llm.storage import shuffles_dropped
from orderscope.session import shared_dir

RARE, END, START, FIRST_OWN = 0, 1, 2, 3
OWN_CLASSES = 65_533
CLASSES = 1 << 16  # a word is known by its class or, if it is rare, by its hash, which is larger

# Counts above this one are reliable as they are.
DISCOUNTED = 5
ADDED = 0.1

# Tokens whose pairs meet in one partition.
PARTITION_TOKENS = 2_000_000

# ``pairs`` and ``counts`` hold pairs of frequent words; ``second`` and ``first`` those of a rare word with the one before and after it.
COUNTS = "part int, pairs binary, counts binary, second binary, first binary"
COUNTS_SCHEMA = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("pairs", "counts", "second", "first"))])


class Counts:
    """Counts per key, added up as they come."""

    def __init__(self, dtype: type):
        self.keys, self.counts = np.empty(0, dtype), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > max(1_000_000, len(self.keys)):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys and their counts."""
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
        self.keys, self.counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
        self.waiting = []
        return self.keys, self.counts


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return (words_of.mix(keys.astype(np.uint64) + np.uint64(7)) % np.uint64(parts)).astype(np.int64)


def dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` by part and value, and where each part begins in it."""
    part = part_of(keys, parts)
    order = np.lexsort((keys, part))
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def squeezed(*columns: np.ndarray) -> bytes:
    """Compressed numbers; bytes of equal weight lie together, as they are alike."""
    planes = b"".join(c.view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns)
    return np.array([len(c) for c in columns], np.int64).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def expanded(data: bytes, *types: type) -> list[np.ndarray]:
    """The columns given to ``squeezed``."""
    lengths, widths = np.frombuffer(data, np.int64, len(types)), np.array([np.dtype(t).itemsize for t in types])
    planes = np.frombuffer(pa.decompress(data[8 * len(types):], int(lengths @ widths), "zstd", asbytes=True), np.uint8)
    columns = np.split(planes, np.cumsum(lengths * widths)[:-1])
    return [np.ascontiguousarray(c.reshape(w, n).T).view(t).ravel() for c, w, n, t in zip(columns, widths, lengths, types)]


def pair_id(word: np.ndarray, other: np.ndarray) -> np.ndarray:
    return words_of.mix(word + words_of.mix(other + np.uint64(11)))


def find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted ``known``, and whether it's there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return place, known[place] == keys


class Model(NamedTuple):
    """What every task needs to know; its size is bounded by the number of classes."""

    own: np.ndarray  # hashes of the frequent words, sorted; their classes are FIRST_OWN, ...
    own_counts: np.ndarray
    parts: int
    texts: int
    tokens: int
    types: int
    weight: float  # of count + ADDED over all words and one unknown word
    alone: np.ndarray  # log10 probability of each class; RARE stands for all rare and unknown words
    discount: np.ndarray  # by count, up to DISCOUNTED; then 1
    total: np.ndarray  # of each class's pairs as first member
    backoff: np.ndarray  # log10 of each class's backoff weight

    def pairs(self, found: words_of.Words, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, word before, word) of every token of a batch, ends included."""
        place, own = find(self.own, found.hash)
        ends = found.first()[1:]
        word = np.insert(np.where(own, (place + FIRST_OWN).astype(np.uint64), found.hash), ends, np.uint64(END))
        doc = np.insert(found.doc, ends, np.arange(texts))
        before = np.concatenate((np.full(1, END, np.uint64), word[:-1]))[:len(word)]
        return doc, np.where(before == END, np.uint64(START), before), word

    def kept(self, n: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return n * np.where(n <= DISCOUNTED, self.discount[np.minimum(n, DISCOUNTED)], 1)

    def chance(self, word: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Probability of each word by itself; ``count`` matters for rare ones."""
        return np.where(word < CLASSES, 10 ** self.alone[np.where(word < CLASSES, word, RARE).astype(np.int64)], (count + ADDED) / self.weight)

    def weights(self, n: np.ndarray, kept: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Total and log10 backoff weight of words followed ``n`` times, ``kept`` after discounts, by words of chance ``covered``."""
        n = np.where(kept < n - 1e-6, n, n + 1)  # something must be left for what wasn't seen
        return n, np.log10((1 - kept / n) / np.maximum(1 - covered, 1e-12))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word's hash occurs in the training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(np.uint64)
        for batch in batches:
            for part in words_of.slices(batch.column(0), words_of.PACK_BYTES):
                counts.add(*np.unique(words_of.words(batch.column(0)[part], words_of.NOT_SPACE).hash, return_counts=True))
        keys, n = counts.total()
        for at in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([words_of.signed(keys[at:at + 100_000]), pa.array(n[at:at + 100_000])], names=["word", "n"])

    return docs.where("train").select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_by_one(rows: pa.Table) -> Iterator[dict]:
    """Rows as dicts, without holding a copy of all."""
    for batch in rows.to_batches(max_chunksize=16):
        yield from batch.to_pylist()


def pair_counts(docs: DataFrame, model: Model) -> DataFrame:
    """Packed counts of all pairs of words in the training texts.

    Of rare words the packs hold the word, the other one, how often they meet
    and, if that other one follows and is rare too, how often it occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def common(counts: Counts) -> pa.RecordBatch:
        keys, n = counts.total()
        order, bounds = dealt(keys, shared.value.parts)
        return pa.RecordBatch.from_pylist([{"part": part, "pairs": keys[order[a:b]].tobytes(), "counts": n[order[a:b]].tobytes()}
                                           for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b], COUNTS_SCHEMA)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        counts = Counts(np.uint32)
        for batch in batches:
            for part in words_of.slices(batch.column(0), words_of.PACK_BYTES):
                texts = batch.column(0)[part]
                _, before, word = m.pairs(words_of.words(texts, words_of.NOT_SPACE), len(texts))
                own = (before < CLASSES) & (word < CLASSES)
                counts.add(*np.unique((before[own] << np.uint64(16) | word[own]).astype(np.uint32), return_counts=True))
                for name, keys, others, some in (("second", word, before, word >= CLASSES), ("first", before, word, ~own & (word < CLASSES))):
                    keys, others = keys[some], others[some]
                    order, bounds = dealt(keys, m.parts)
                    yield pa.RecordBatch.from_pylist([{"part": k, name: squeezed(keys[order[a:b]], others[order[a:b]])}
                                                      for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b], COUNTS_SCHEMA)
                if len(counts.keys) > 4_000_000:
                    yield common(counts)
                    counts = Counts(np.uint32)
        yield common(counts)

    def merge(rows: pa.Table) -> pa.Table:
        m, part = shared.value, rows["part"][0].as_py()
        counts, rare = Counts(np.uint32), {"second": [], "first": []}
        for row in one_by_one(rows):
            if row["pairs"] is not None:
                counts.add(np.frombuffer(row["pairs"], np.uint32), np.frombuffer(row["counts"], np.int64))
            for name, packs in rare.items():
                if row[name] is not None:
                    packs.append(expanded(row[name], np.uint64, np.uint64))
        keys, n = counts.total()
        out = [{"part": part, "pairs": keys.tobytes(), "counts": n.tobytes()}]
        for name, packs in rare.items():
            if packs:
                word, other = (np.concatenate(x) for x in zip(*packs))
                order = np.lexsort((other, word))
                word, other = word[order], other[order]
                new = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (other[1:] != other[:-1]))))
                n = np.diff(np.append(new, len(word)))
                _, at, times = np.unique(word, return_inverse=True, return_counts=True)
                occurs = times[at][new]
                word, other = word[new], other[new]
                out.append({"part": part, name: squeezed(word, other, n, occurs)})
                if name == "second":  # pairs of two rare words also lie with the first one
                    both = np.flatnonzero(other >= CLASSES)
                    order, bounds = dealt(other[both], m.parts)
                    order = both[order]
                    out += [{"part": k, "first": squeezed(*(x[order[a:b]] for x in (other, word, n, occurs)))}
                            for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        return pa.Table.from_pylist(out, COUNTS_SCHEMA)

    return docs.where("train").select("text").mapInArrow(count, COUNTS).groupBy("part").applyInArrow(merge, COUNTS)


RARE_COUNTS = np.uint64, np.uint64, np.int64, np.int64


def discounts(ones: list[int]) -> np.ndarray:
    """Good-Turing discounts, from how many pairs occur 1, 2, ... ``DISCOUNTED`` + 1 times.

    Where these are too few for it, half a count is taken off instead.
    """
    out = np.ones(DISCOUNTED + 1)
    for r in range(1, DISCOUNTED + 1):
        out[r] = 1 - 0.5 / r
        if min(ones) > 0 and (common := (DISCOUNTED + 1) * ones[DISCOUNTED] / ones[0]) < 1:
            turing = ((r + 1) * ones[r] / (r * ones[r - 1]) - common) / (1 - common)
            out[r] = turing if 0 < turing < 1 else out[r]
    return out


def fit(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model's bounded part, and its count tables; ``docs`` have ``text`` and ``train``."""
    shared_dir(docs.sparkSession)
    with shuffles_dropped(docs.sparkSession):
        words = word_counts(docs).checkpoint()
    total = words.agg(F.sum("n"), F.count("*")).first()
    texts = docs.where("train").count()
    tokens, types = (total[0] or 0) + texts, total[1] + (texts > 0)
    top = words.orderBy(F.desc("n"), "word").limit(OWN_CLASSES).toArrow()
    own, own_counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(own)
    own, own_counts = own[order], own_counts[order]
    rare = tokens - texts - int(own_counts.sum()) + ADDED * (total[1] - len(own))
    classes = np.concatenate(([rare, texts, 0], own_counts)).astype(float) + ADDED
    classes[START] = 0
    with np.errstate(divide="ignore"):
        alone = np.log10(classes / classes.sum())
    size = len(alone)
    model = Model(own, own_counts, max(1, -(-tokens // PARTITION_TOKENS)), texts, tokens, types,
                  classes.sum(), alone, np.ones(DISCOUNTED + 1), np.zeros(size), np.zeros(size))
    with shuffles_dropped(docs.sparkSession):
        pairs = pair_counts(docs, model).checkpoint()

    def how_many(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in one_by_one(pa.Table.from_batches([batch])):
                if row["pairs"] is not None:
                    n = np.frombuffer(row["counts"], np.int64)
                elif row["second"] is not None:
                    n = expanded(row["second"], *RARE_COUNTS)[2]
                else:
                    _, other, n, _ = expanded(row["first"], *RARE_COUNTS)
                    n = n[other < CLASSES]  # others are counted with their second word
                n = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(1, DISCOUNTED + 2)), pa.array(n[1:DISCOUNTED + 2])], names=["r", "n"])

    seen = {row.r: row.n for row in pairs.mapInArrow(how_many, "r long, n long").groupBy("r").agg(F.sum("n").alias("n")).collect()}
    model = model._replace(discount=discounts([seen.get(r, 0) for r in range(1, DISCOUNTED + 2)]))

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, size))
        for batch in batches:
            for row in one_by_one(pa.Table.from_batches([batch])):
                if row["pairs"] is not None:
                    keys, n = np.frombuffer(row["pairs"], np.uint32), np.frombuffer(row["counts"], np.int64)
                    first, chance = keys >> np.uint32(16), model.chance(keys & np.uint32(0xFFFF), n)
                else:
                    word, first, n, occurs = expanded(row["second"], *RARE_COUNTS)
                    own = first < CLASSES
                    first, n, chance = first[own].astype(np.int64), n[own], model.chance(word[own], occurs[own])
                for k, x in enumerate((n, model.kept(n), chance)):
                    sums[k] += np.bincount(first, x, minlength=size)
        some = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(x[some]) for x in sums)], names=["first", "n", "kept", "alone"])

    found = (pairs.where("first is null").mapInArrow(masses, "first long, n double, kept double, alone double")
             .groupBy("first").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"), F.sum("alone").alias("alone")).toArrow())
    first = found["first"].to_numpy()
    model.total[first], model.backoff[first] = model.weights(*(found[c].to_numpy() for c in ("n", "kept", "alone")))
    return model, pairs


class RareWords:
    """What a partition knows of its rare words: their pairs with the word before and after them."""

    def __init__(self, model: Model, packs: dict[str, list[list[np.ndarray]]]):
        self.model, self.ids, self.n = model, {}, {}
        tables = {name: [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, t) for t in RARE_COUNTS]
                  for name, found in packs.items()}
        for name, (word, other, n, _) in tables.items():
            ids = pair_id(word, other)
            order = np.argsort(ids)
            self.ids[name], self.n[name] = ids[order], n[order]
        word, _, _, occurs = tables["second"]
        self.words, at = np.unique(word, return_index=True)
        self.occurs = occurs[at]
        word, other, n, occurs = tables["first"]
        self.firsts, at = np.unique(word, return_inverse=True)
        self.total, self.backoff = model.weights(*(np.bincount(at, x, minlength=len(self.firsts))
                                                   for x in (n, model.kept(n), model.chance(other, occurs))))

    def met(self, name: str, word: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How often the two were seen together."""
        place, there = find(self.ids[name], pair_id(word, other))
        return np.where(there, self.n[name][place], 0) if len(self.n[name]) else np.zeros(len(word), np.int64)

    def as_second(self, word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each word after ``before``, and how often it occurs.

        If both are rare, the score lacks what only the first word's partition knows.
        """
        m, n = self.model, self.met("second", word, before)
        place, there = find(self.words, word)
        occurs = np.where(there, self.occurs[place], 0) if len(self.words) else np.zeros(len(word), np.int64)
        own = before < CLASSES
        first = np.where(own, before, START).astype(np.int64)
        seen = np.where(own, np.log10(np.maximum(m.kept(n), 1e-300) / np.maximum(m.total[first], 1)), 0)
        return np.where(n > 0, seen, np.where(own, m.backoff[first], 0) + np.log10((occurs + ADDED) / m.weight)), occurs

    def as_first(self, word: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Score of ``after`` following each word; if it's rare and they never met, its own chance is left out."""
        m, n = self.model, self.met("first", word, after)
        place, there = find(self.firsts, word)
        total, backoff = (np.where(there, x[place], y) if len(x) else np.full(len(word), y) for x, y in ((self.total, 1.0), (self.backoff, 0.0)))
        alone = np.where(after < CLASSES, m.alone[np.where(after < CLASSES, after, END).astype(np.int64)], 0)
        return np.where(n > 0, np.log10(np.maximum(m.kept(n), 1e-300) / total), backoff + alone)


# A block's pairs for one partition: those of frequent words with their number of places, and rare words with the one before and after.
VISIT = np.uint32, np.uint32, np.uint16, np.uint64, np.uint64, np.uint16, np.uint64, np.uint64, np.uint16


def score(docs: DataFrame, model: Model, tables: DataFrame) -> DataFrame:
    """Each document as ``row`` with n_tokens, n_known, base_score and score.

    ``base_score`` takes each word by itself, with ``ADDED`` on top of every
    count.  Both are log10 probabilities of the whole text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != "text"]
    docs = docs.select(F.struct(*rest).alias("row"), "text")
    row_type = docs.schema["row"].dataType.simpleString()
    own = f"docs array<struct<row:{row_type},n_tokens:long,n_known:long,base:double>>"
    schema = f"{COUNTS}, block long, visit binary, {own}"
    empty = docs.sparkSession.createDataFrame([], schema)
    arrow = empty.toArrow().schema

    def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in words_of.slices(batch.column(1), words_of.PACK_BYTES):
                for at in range(part.start, part.stop, 65_536):
                    texts = batch.column(1)[at:min(part.stop, at + 65_536)]
                    block += 1
                    yield from sent(m, block, batch.column(0)[at:at + len(texts)], texts)

    def sent(m: Model, block: int, rows: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        found = words_of.words(texts, words_of.NOT_SPACE)
        doc, before, word = m.pairs(found, len(texts))
        counts = np.concatenate(([0, m.texts, 0], m.own_counts))
        own = word < CLASSES
        count = counts[np.where(own, word, RARE).astype(np.int64)]
        base = np.bincount(doc, np.where(own, np.log10(count + ADDED), 0), minlength=len(texts))
        known = np.bincount(doc[own & (count > 0)], minlength=len(texts))
        tokens = np.bincount(doc, minlength=len(texts))
        each = pa.StructArray.from_arrays([rows, pa.array(tokens), pa.array(known), pa.array(base - tokens * np.log10(m.tokens + ADDED * (m.types + 1)))],
                                          ["row", "n_tokens", "n_known", "base"])
        columns = {"part": [block % m.parts], "block": [block], "docs": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), each)}
        yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in ("part", "block") else columns[f.name].cast(f.type)
                                          if f.name in columns else pa.nulls(1, f.type) for f in arrow], schema=arrow)
        owner, common = doc.astype(np.uint16), own & (before < CLASSES)
        columns, bounds = [], []
        keys = (before[common] << np.uint64(16) | word[common]).astype(np.uint32)
        order, at = dealt(keys, m.parts)
        keys, members = keys[order], owner[common][order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
        places = np.diff(np.append(first, len(keys))).astype(np.uint32)
        columns += [keys[first], places, members]
        bounds += [np.searchsorted(first, at)] * 2 + [at]
        for keys, others, some in ((word, before, ~own), (before, word, before >= CLASSES)):
            order, at = dealt(keys[some], m.parts)
            columns += [x[some][order] for x in (keys, others, owner)]
            bounds += [at] * 3
        yield pa.RecordBatch.from_pylist([{"part": k, "block": block, "visit": squeezed(*(c[at[k]:at[k + 1]] for c, at in zip(columns, bounds)))}
                                          for k in range(m.parts) if any(at[k] < at[k + 1] for at in bounds)], arrow)

    sums = f"block long, members binary, score binary, base binary, known binary, {own}"
    sums_arrow = docs.sparkSession.createDataFrame([], sums).toArrow().schema

    def look_up(rows: pa.Table) -> pa.Table:
        m = shared.value
        counts, packs = Counts(np.uint32), {"second": [], "first": []}
        is_table = pc.is_null(rows["block"])
        for row in one_by_one(rows.filter(is_table).select(COUNTS_SCHEMA.names)):
            if row["pairs"] is not None:
                counts.add(np.frombuffer(row["pairs"], np.uint32), np.frombuffer(row["counts"], np.int64))
            for name, found in packs.items():
                if row[name] is not None:
                    found.append(expanded(row[name], *RARE_COUNTS))
        known, count = counts.total()
        rare = RareWords(m, packs)
        visitors = rows.filter(pc.invert(is_table))
        out = [visitors.filter(pc.is_valid(visitors["docs"])).select(["block", "docs"])]
        made = []
        for row in one_by_one(visitors.filter(pc.is_null(visitors["docs"])).select(["block", "visit"])):
            keys, places, owner, word, before, second, first, after, follower = expanded(row["visit"], *VISIT)
            place, there = find(known, keys)
            n = np.where(there, count[place], 0) if len(known) else np.zeros(len(keys), np.int64)
            head = keys >> np.uint32(16)
            value = np.where(n > 0, np.log10(np.maximum(m.kept(n), 1e-300) / np.maximum(m.total[head], 1)), m.backoff[head] + m.alone[keys & np.uint32(0xFFFF)])
            score, occurs = rare.as_second(word, before)
            some = np.unique(np.concatenate((owner, second, follower)))
            sums = [np.bincount(members, x, minlength=int(some[-1]) + 1)[some] for members, x in (
                (np.concatenate((owner, second, follower)), np.concatenate((np.repeat(value, places), score, rare.as_first(first, after)))),
                (second, np.log10(occurs + ADDED)), (second, occurs > 0))]
            made.append({"block": row["block"], "members": some.tobytes(), "score": sums[0].tobytes(),
                         **({"base": sums[1].tobytes(), "known": sums[2].astype(np.uint32).tobytes()} if len(second) else {})})
        out.append(pa.Table.from_pylist(made, sums_arrow))
        return pa.concat_tables(out, promote_options="default").select(sums_arrow.names).cast(sums_arrow)

    def total(rows: pa.Table) -> pa.Table:
        own = rows.filter(pc.is_valid(rows["docs"]))["docs"].combine_chunks().flatten()
        sums = {"score": np.zeros(len(own)), "base": own.field("base").to_numpy().copy(), "known": own.field("n_known").to_numpy().astype(float)}
        for row in rows.filter(pc.is_null(rows["docs"])).drop_columns(["docs"]).to_pylist():
            members = np.frombuffer(row["members"], np.uint16)
            for name, x in sums.items():
                if row[name] is not None:
                    x[members] += np.frombuffer(row[name], np.uint32 if name == "known" else float)
        return pa.table({"row": own.field("row"), "n_tokens": own.field("n_tokens"), "n_known": pa.array(sums["known"].astype(np.int64)),
                         "base_score": sums["base"], "score": sums["score"]})

    visits = docs.mapInArrow(travel, schema)
    kept = tables.select("*", *(F.lit(None).cast(empty.schema[c].dataType).alias(c) for c in ("block", "visit", "docs")))
    return (visits.union(kept).groupBy("part").applyInArrow(look_up, sums).groupBy("block")
            .applyInArrow(total, f"row {row_type}, n_tokens long, n_known long, base_score double, score double"))


def score_documents(docs: DataFrame, train: Column, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> tuple[Model, DataFrame]:
    """Fit on the documents that meet ``train`` and score all."""
    docs = docs.select(*keep, F.coalesce(train, F.lit(True)).alias("train"), F.col(text).alias("text"))
    model, tables = fit(docs)
    return model, score(docs, model, tables)
