"""Line dedup: lines that repeat an earlier line, exactly or within a few edits.

Lines of nearly the same length are cut at the same places into t + 1 segments,
the later ones counted from the end.  Of two lines within t edits, one segment
stays whole and moves by no more than the number of segments before or after it.
So each line has a key for every segment, and for each such move of it, and
lines that share a key are verified by banded bit-parallel edit distance.  A
64-bit digest of byte pairs, of which one edit changes four bits at most, keeps
unlike lines with a common segment apart before that.

Edits count bytes of UTF-8.  Lines shorter than ``SHORTEST_NEAR`` bytes only
repeat exact copies, and those below ``SHORTEST`` bytes always stay, as do
blank ones.  Blanks around a line don't count.  The first place of a line, by
document id and line number, keeps it.  Null and empty texts have no lines.
Rows that repeat an id and its text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm import text as words_of
from orderscope.llm.edits import edits_within
from orderscope.llm.storage import written

EDITS = 2
SHORTEST = 10
SHORTEST_NEAR = 30

# Size of the map of lines that may have a partner, and of each bitmap that Spark makes of a part of it.
FILTER_BITS = 1 << 23
BITMAP_BITS = 1 << 15

# The class of each pair of bytes, as one bit of 64.
PAIR_BIT = np.uint64(1) << (words_of.mix(np.arange(1 << 16, dtype=np.uint64)) & np.uint64(63))


def line_ranges(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(data, text, number, start, stop) of every line that takes part; positions within ``data``."""
    data, offsets = words_of.buffer(texts)
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    start = start[start < len(data)]
    if not len(start):
        none = np.empty(0, np.int64)
        return data, none, none, none, none
    doc = np.searchsorted(offsets, start, side="right") - 1
    number = np.arange(len(start)) - np.searchsorted(doc, doc)
    stop = np.minimum(np.append(start[1:], len(data)), offsets[doc + 1])
    # Without blanks around it: from the first to the last other byte.
    solid = np.flatnonzero(words_of.NOT_SPACE[data])
    first, after = np.searchsorted(solid, start), np.searchsorted(solid, stop)
    some = after > first
    doc, number, first, after = doc[some], number[some], first[some], after[some]
    start, stop = solid[first], solid[after - 1] + 1
    long_enough = stop - start >= SHORTEST
    return data, doc[long_enough], number[long_enough], start[long_enough], stop[long_enough]


def pair_digest(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each line, the parity of its byte pairs in 64 classes."""
    bits = PAIR_BIT[data[:-1].astype(np.uint16) << 8 | data[1:]]
    running = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)))
    return running[stop - 1] ^ running[start]


def segment_keys(texts: pa.Array, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, line, digest) of the lines' segments; lines within ``edits``, a small number, have a key in common."""
    data, _, _, start, stop = line_ranges(texts)
    near = stop - start >= SHORTEST_NEAR
    start, stop = start[near], stop[near]
    sums = words_of.RangeHash(words_of.BYTE_VALUE[data])
    line, once = np.unique(sums(start, stop), return_index=True)
    start, stop = start[once], stop[once]
    digest = pair_digest(data, start, stop) if len(start) else line
    # Lines are compared within a class of lengths; those just below the next class belong to it too.
    width = 4 * max(edits, 1)
    own, reached = ((stop - start + more - SHORTEST_NEAR) // width for more in (0, edits))
    both = np.concatenate((np.arange(len(line)), np.flatnonzero(reached > own)))
    group = np.concatenate((own, reached[reached > own]))
    start, stop, line, digest = start[both], stop[both], line[both], digest[both]
    least = SHORTEST_NEAR + group * width - edits  # no line of the class is shorter
    keys = []
    for k in range(edits + 1):
        moves = min(k, edits - k)
        origin = start if 2 * k <= edits else stop - least
        begin, end = origin + k * least // (edits + 1), origin + (k + 1) * least // (edits + 1) - moves
        for move in range(moves + 1):
            keys.append(words_of.mix(sums(begin + move, np.maximum(begin, end) + move) + (group * (edits + 1) + k).astype(np.uint64)))
    return np.concatenate(keys), np.tile(line, len(keys)), np.tile(digest, len(keys))


def _keys(docs: DataFrame, edits: int) -> DataFrame:
    """One row per key of every line, with copies of a line in one batch reduced to one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words_of.slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([words_of.signed(x) for x in segment_keys(batch.column(0)[part], edits)],
                                                 names=["key", "line", "digest"])

    return docs.select("text").mapInArrow(words_of.giving_back(run), "key long, line long, digest long")


def bitmap(buckets: dict[int, bytes]) -> np.ndarray:
    """Spark's bitmaps by number, put together as one array of booleans."""
    marked = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS), bool)
    for bucket, bits in buckets.items():
        marked[bucket] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return marked.ravel()


def near_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(a, b): hashes of all different lines within ``edits`` edits of each other; ``docs`` are ``identified``."""
    # Most keys belong to one line only.  Of those with several, each line's first or last row has another line beside it.
    beside = Window.partitionBy("key").orderBy("line")
    keys = written(_keys(docs, edits).select("*", F.lag("line").over(beside).alias("before"), F.lead("line").over(beside).alias("after"))
                   .where("before <> line or after <> line").select("key", "line", "digest").distinct())
    alike = F.bit_count(F.col("i.digest").bitwiseXOR(F.col("p.digest"))) <= 4 * edits
    pairs = written(keys.alias("i").join(keys.alias("p"), (F.col("i.key") == F.col("p.key")) & (F.col("i.line") < F.col("p.line")) & alike)
                    .select(F.col("i.line").alias("a"), F.col("p.line").alias("b")).distinct())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()

    # Most lines have no partner.  A map of the wanted hashes' last bits, whatever their number, leaves nearly all of them out early.
    bit = F.col("line").bitwiseAND(FILTER_BITS - 1)
    filled = (wanted.groupBy(F.floor(bit / BITMAP_BITS).alias("bucket"))
              .agg(F.bitmap_construct_agg(bit % BITMAP_BITS).alias("bits")))
    marks = docs.sparkSession.sparkContext.broadcast({row.bucket: bytes(row.bits) for row in filled.collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = bitmap(marks.value)
        for batch in batches:
            for part in words_of.slices(batch.column(0)):
                data, _, _, start, stop = line_ranges(batch.column(0)[part])
                line = words_of.RangeHash(words_of.BYTE_VALUE[data])(start, stop)
                some = np.flatnonzero((stop - start >= SHORTEST_NEAR) & marked[line & np.uint64(FILTER_BITS - 1)])
                body = [data[a:b].tobytes() for a, b in zip(start[some].tolist(), stop[some].tolist())]
                yield pa.RecordBatch.from_arrays([words_of.signed(line[some]), pa.array(body, pa.binary())], names=["line", "body"])

    bodies = (docs.select("text").mapInArrow(words_of.giving_back(run), "line long, body binary")
              .join(wanted.hint("merge"), "line", "left_semi").groupBy("line").agg(F.first("body").alias("body")))
    both = (pairs.join(bodies.select(F.col("line").alias("a"), F.col("body").alias("body_a")), "a")
            .join(bodies.select(F.col("line").alias("b"), F.col("body").alias("body_b")), "b"))
    within = F.udf(lambda a, b: edits_within(a, b, edits) is not None, "boolean", useArrow=True)
    return both.where(within("body_a", "body_b")).select("a", "b")


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(id, version, removed, links): numbers of each document's repeated lines, and of its lines' near lines.

    ``docs`` are ``identified``.  Documents without either have no row.
    """
    def find(texts: pa.Array) -> list[pa.Array]:
        data, doc, number, start, stop = line_ranges(texts)
        each = pa.StructArray.from_arrays([words_of.signed(words_of.RangeHash(words_of.BYTE_VALUE[data])(start, stop)),
                                           pa.array(number, pa.int32())], ["line", "number"])
        return [pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)), each)]

    # Stored, as three steps below start from it.
    places = written(words_of.per_text(docs, find, "lines array<struct<line:long,number:int>>", keep=["id", "version"])
                     .select("row.*", F.explode("lines").alias("l")).select("id", "version", "l.*"))
    place = F.struct("id", "version", "number")
    firsts = places.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    links = written(near_lines(docs, edits))
    links = links.union(links.select("b", "a")).toDF("line", "other")
    near = (links.join(firsts.select(F.col("line").alias("other"), "first"), "other")
            .groupBy("line").agg(F.min("first").alias("near"), F.count("*").alias("links")))
    known = firsts.join(near, "line", "left").where("first <> last or links > 0")
    again = F.coalesce(F.col("near") < F.col("first"), F.lit(False)) | (place != F.col("first"))
    return (places.join(known, "line").groupBy("id", "version")
            .agg(F.array_sort(F.collect_set(F.when(again, F.col("number")))).alias("removed"),
                 F.sum(F.coalesce("links", F.lit(0))).alias("links")))


def remove_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", edits: int = EDITS) -> DataFrame:
    """Each document as ``row``, its ``text`` without repeated lines, ``n_lines``, ``removed`` numbers (from 0) and ``links``."""
    found = repeated_lines(words_of.identified(docs, text, doc_id), edits)
    lines = F.split(F.col("row")[text], "\n", -1)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).select(
        "row", *words_of.identity(F.col("row")[text], F.col("row")[doc_id]),
        F.when(F.col("row")[text].isNull(), 0).otherwise(F.size(lines)).alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.filter(lines, lambda _, number: ~F.array_contains(removed, number))
    return (rows.join(found, rows["id"].eqNullSafe(found["id"]) & (rows["version"] == found["version"]), "left")
            .select("row", F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(F.col("row")[text]).alias("text"),
                    "n_lines", removed.alias("removed"), F.coalesce("links", F.lit(0)).alias("links")))
