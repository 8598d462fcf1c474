"""Near-duplicate documents by order MinHash.

A text's words form overlapping runs of five, each labelled with how often it
occurred before.  For every row of the sketch a different hash picks the
``PICKED`` smallest labelled runs, which then count in the order of the text.
Two texts agree in a row if they share these runs in the same order, which is
the likelier the fewer edits lie between them.

Texts that agree in a row, or in two neighbouring rows, form a group.  Within
it each is first compared with the group's most typical text, the one whose
rows are shared most widely: for copies of one original, that is the original.
A candidate counts when a banded alignment of their words needs edits for 10 % of
the longer text at most, however the edits are spread: one changed word in
twenty leaves the texts alike but breaks a quarter of their runs.  Classes are
the connected components of these links.

Texts of groups that still hold several classes, such as pages on a common
template, are then compared with all others of their kind that can share 80 % of
their runs.  Sorted by how common they are, the first runs of two such texts
must have one in common, which leaves out pairs that only share the template.

Equal texts form one class from the start, null and empty texts included.
Texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm import text as words_of
from orderscope.llm.components import components
from orderscope.llm.edits import edits_within
from orderscope.llm.storage import joins_filtered, written

RUN = 5
ROWS = 20
PICKED = 2

# Words that may stay the same in an alignment, as a share of the longer text, and runs shared by texts on a template.
SIMILARITY = 0.9
SHARED_RUNS = 0.8


# Runs count as common from this many texts on, among one in ``SAMPLED`` texts.
SAMPLED = 8
COMMON = 4
COMMON_RUNS = 1_000_000


def word_runs(found: words_of.Words, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each text's word runs in order; a text with fewer words is one run."""
    first = found.first()
    count = np.diff(first)
    start = np.flatnonzero(np.arange(len(found.doc)) <= np.maximum(first[1:] - run, first[:-1])[found.doc])
    doc = found.doc[start]
    return doc, words_of.RangeHash(found.hash)(start, start + np.minimum(count[doc], run))


def labelled_runs(found: words_of.Words, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ``word_runs``, where a hash also tells how often the run occurred before."""
    doc, hashes = word_runs(found, run)
    own = hashes ^ words_of.mix(doc.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    again = np.concatenate(([False], own[order][1:] == own[order][:-1]))[:len(order)]
    place = np.arange(len(order))
    earlier = np.empty(len(order), np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(again, 0, place)) if len(order) else 0
    return doc, words_of.mix(hashes + earlier)


def sketches(texts: pa.Array, rows: int = ROWS, picked: int = PICKED) -> np.ndarray:
    """Order MinHash of each text, one row per text; texts without words have zeros."""
    doc, hashes = labelled_runs(words_of.words(texts))
    out = np.zeros((len(texts), rows), np.uint64)
    if not len(doc):
        return out
    begin = np.flatnonzero(np.concatenate(([True], np.diff(doc) > 0)))
    owner = doc[begin]
    size = np.diff(np.append(begin, len(doc)))
    most = np.uint64(2 ** 64 - 1)
    for row in range(rows):
        value = words_of.mix(hashes + np.uint64((row + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        places = []
        for _ in range(picked):
            least = np.minimum.reduceat(value, begin)
            at = np.flatnonzero(value == np.repeat(least, size))
            at = at[np.concatenate(([True], np.diff(doc[at]) > 0))]
            places.append(at)
            value[at] = most
        chosen = np.sort(np.stack(places), axis=0)  # texts with fewer runs repeat one
        total = np.full(len(begin), row, np.uint64)
        for at in chosen:
            total = words_of.mix(total + hashes[at])
        out[owner, row] = total
    return out


def shared_keys(keyed: DataFrame) -> DataFrame:
    """``keyed`` rows whose ``key`` occurs more than once, and its ``count``."""
    return keyed.join(keyed.groupBy("key").count().where("count > 1"), "key")


def groups(sketched: DataFrame) -> DataFrame:
    """(key, version, count): the members of every group of at least two texts, and how many it has.

    Texts that agree in two neighbouring rows agree in each of them, so only
    rows that are shared are paired.
    """
    keys = F.transform("sketch", lambda value, row: F.xxhash64(value, row))
    rows = written(shared_keys(sketched.select("version", F.posexplode(keys).alias("row", "key"))))
    following = rows.select("version", ((F.col("row") + ROWS - 1) % ROWS).alias("row"), F.col("key").alias("next"))
    pairs = written(rows.join(following, ["version", "row"]).select("version", F.xxhash64("key", "next").alias("key")))
    return rows.select("key", "version", "count").union(written(shared_keys(pairs).select("key", "version", "count")))


def candidates(sketched: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b, agree): each text with the most typical text of each of its groups, and in how many rows both agree."""
    typical = members.groupBy("version").agg(F.sum(F.log2("count")).alias("weight"))
    centres = (members.join(typical, "version").groupBy("key")
               .agg(F.max(F.struct("weight", "version")).getField("version").alias("centre")))
    found = (members.join(centres, "key").where("version <> centre")
             .select(F.greatest("version", "centre").alias("a"), F.least("version", "centre").alias("b")).distinct())
    one = sketched.select(F.col("version").alias("a"), F.col("sketch").alias("sketch_a"))
    other = sketched.select(F.col("version").alias("b"), F.col("sketch").alias("sketch_b"))
    agree = F.size(F.filter(F.zip_with("sketch_a", "sketch_b", lambda x, y: x == y), lambda same: same))
    return found.join(one, "a").join(other, "b").select("a", "b", agree.alias("agree"))


def alike(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether two texts, given as word hashes, align with edits for at most the rest of ``similarity``."""
    small, large = sorted((len(a), len(b)))
    limit = int((1 - similarity) * large + 1e-9)
    if large - small > limit:
        return False
    # Each edit takes at most one word from what both have in common, in whatever order.
    kinds = np.union1d(a, b)
    counts = [np.bincount(np.searchsorted(kinds, x), minlength=len(kinds)) for x in (a, b)]
    if large - np.minimum(*counts).sum() > limit:
        return False
    same = a[:small] == b[:small]
    head = small if same.all() else int(same.argmin())
    a, b = a[head:], b[head:]
    small -= head
    same = a[len(a) - small:][::-1] == b[len(b) - small:][::-1]
    tail = small if same.all() else int(same.argmin())
    return edits_within(a[:len(a) - tail].tolist(), b[:len(b) - tail].tolist(), limit) is not None


def grouped_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """(version, text): each text of a group once; no others are ever compared, so most are dropped before the shuffle."""
    grouped = written(members.groupBy("version").agg(F.max("count").alias("count"))).where("count > 1")
    with joins_filtered(docs.sparkSession):
        return written(docs.select("version", "text").join(grouped.hint("merge"), "version", "left_semi").dropDuplicates(["version"]))


def word_hashes(texts: DataFrame) -> DataFrame:
    """(version, words): the words of each of ``texts`` as 32-bit hashes."""
    def hashes(texts: pa.Array) -> list[pa.Array]:
        found = words_of.words(texts)
        ends, data = found.first(), (found.hash >> np.uint64(32)).astype(np.uint32)
        return [pa.array([data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())]

    return written(words_of.per_text(texts, hashes, "words binary", keep=["version"]).select("row.version", "words"))


def verified(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are alike, by their ``word_hashes``."""
    both = (pairs.select("a", "b").join(words.toDF("a", "words_a"), "a").join(words.toDF("b", "words_b"), "b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(k) for k in ("words_a", "words_b"))
            same = [alike(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)) for x, y in zip(a, b)]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return both.mapInArrow(words_of.giving_back(check), "a long, b long")


def first_runs(texts: pa.Array, common: np.ndarray, often: np.ndarray, similarity: float = SHARED_RUNS) -> tuple[np.ndarray, ...]:
    """(text, run, size, early) of the rarest runs of each text, of which it has ``size`` different ones.

    ``common`` are sorted hashes of common runs and ``often`` their counts; the
    result holds for any counts, good ones only make it more selective.  If two
    texts share enough runs, one of the ``early`` runs of the text
    with fewer runs is among those of the other.
    """
    doc, hashes = word_runs(words_of.words(texts))
    count = np.zeros(len(hashes), np.int64)
    if len(common):
        place = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        count = np.where(common[place] == hashes, often[place], 0)
    order = np.lexsort((hashes, count, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])))[:len(doc)]
    doc, hashes = doc[new], hashes[new]
    size = np.bincount(doc, minlength=len(texts))[doc]
    place = np.arange(len(doc)) - np.searchsorted(doc, doc)
    # All but the first of these are fewer than what two alike texts must share.
    some = place <= (1 - similarity) * size + 1e-6
    early = place <= (1 - similarity) / (1 + similarity) * size + 1e-6
    return doc[some], hashes[some], size[some], early[some]


def unlinked_pairs(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): ``grouped_texts`` of different ``classes`` (version, root) that can be alike, where a group holds several."""
    rooted = members.select("key", "version").join(classes, "version", "left").withColumn("root", F.coalesce("root", "version"))
    several = rooted.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("key")
    open_texts = written(rooted.join(several, "key", "left_semi").select("version", "root").distinct())
    texts = written(texts.join(open_texts.hint("merge"), "version"))

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words_of.slices(batch.column(0)):
                doc, hashes = word_runs(words_of.words(batch.column(0)[part]))
                _, once = np.unique(hashes ^ words_of.mix(doc.astype(np.uint64)), return_index=True)
                yield pa.RecordBatch.from_arrays([words_of.signed(hashes[once])], names=["run"])

    common = (texts.where(F.pmod(F.xxhash64("version"), F.lit(SAMPLED)) == 0).select("text").mapInArrow(words_of.giving_back(all_runs), "run long")
              .groupBy("run").count().where(F.col("count") >= COMMON).orderBy(F.desc("count"), "run").limit(COMMON_RUNS).toArrow())
    hashes, often = common["run"].to_numpy().view(np.uint64), common["count"].to_numpy()
    order = np.argsort(hashes)
    shared = texts.sparkSession.sparkContext.broadcast((hashes[order], often[order]))

    def find(texts: pa.Array) -> list[pa.Array]:
        doc, run, size, early = first_runs(texts, *shared.value)
        each = pa.StructArray.from_arrays([words_of.signed(run), pa.array(size, pa.int32()), pa.array(early)], ["run", "size", "early"])
        return [pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)), each)]

    runs = (words_of.per_text(texts, find, "runs array<struct<run:long,size:int,early:boolean>>", keep=["version", "root"])
            .select("row.*", F.explode("runs").alias("r")).select("version", "root", "r.*"))
    a, b = runs.where("early").drop("early").alias("a"), runs.drop("early").alias("b")
    can_be = ((F.col("a.run") == F.col("b.run")) & (F.col("a.root") != F.col("b.root")) & (F.col("a.size") <= F.col("b.size"))
              & (F.col("a.size") >= SHARED_RUNS * F.col("b.size") - 1e-6))
    return a.join(b, can_be).select(F.greatest("a.version", "b.version").alias("a"), F.least("a.version", "b.version").alias("b")).distinct()


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """(version, root) of every text that belongs with another; ``docs`` are ``identified``."""
    def sketch(texts: pa.Array) -> list[pa.Array]:
        found = sketches(texts)
        ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * ROWS)
        return [pa.ListArray.from_arrays(ends, words_of.signed(found.ravel()))]

    sketched = written(words_of.per_text(docs, sketch, "sketch array<long>", keep=["version"])
                       .where(F.element_at("sketch", 1) != 0).groupBy("row.version").agg(F.first("sketch").alias("sketch")))
    members = groups(sketched)
    found = written(candidates(sketched, members))
    texts = grouped_texts(members, docs)
    words = word_hashes(texts)
    # Most texts join their class by their best candidate; others need a look only where they'd connect two classes.
    either = found.union(found.select("b", "a", "agree"))
    best = written(either.groupBy("a").agg(F.max(F.struct("agree", "b")).alias("best"))
                   .select(F.greatest("a", "best.b").alias("a"), F.least("a", "best.b").alias("b")).distinct())
    links = written(verified(best, words))
    classes = written(components(links))
    rest = found.join(best, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        rest = (rest.join(classes.toDF(side, f"root_{side}"), side, "left")
                .withColumn(f"root_{side}", F.coalesce(f"root_{side}", side)))
    more = written(verified(written(rest.where("root_a <> root_b").select("a", "b")), words))
    links = links.union(more)
    classes = written(components(links)).toDF("version", "root")
    return components(links.union(verified(written(unlinked_pairs(members, classes, texts)), words)))


def with_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each document as ``row`` with its ``class``: the smallest document id among its near copies.

    ``first`` marks the document of each class to keep: the first by id, then
    by the text's hash, with any rows that repeat both.  Documents without an
    id come last.  ``root`` tells classes apart even if ids repeat.
    """
    classes = near_copy_classes(words_of.identified(docs, text, doc_id)).toDF("version", "root")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).select(
        "row", *words_of.identity(F.col("row")[text], F.col("row")[doc_id]))
    rows = rows.join(classes, "version", "left").withColumn("root", F.coalesce("root", "version"))
    order = F.struct(F.col("id").isNull(), "id", "version")
    heads = rows.groupBy("root").agg(F.min(order).alias("head"), F.count("*").alias("members"))
    return rows.join(heads, "root").select("row", F.col("head.id").alias("class"), "members", (order == F.col("head")).alias("first"), "root")


def keep_one_per_class(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class of near copies."""
    return with_classes(docs, text, doc_id).where("first").dropDuplicates(["root"]).select("row.*")
