"""Substring dedup: passages that documents share are kept once.

Two kinds of runs are hashed.  A run that occurs more than once in the corpus
stays where it comes first, by document id and position, and leaves every
other place.

* Runs of sentences.  A sentence ends at a mark such as . ! ? or a line break,
  or after ``LONGEST`` words.  A run starts at each sentence and takes as many
  as it needs for ``RUN_WORDS`` words, two at least, so that short phrases
  aren't mistaken for shared passages.
* Runs of ``RUN_WORDS`` words that start anywhere.  Those with the smallest hash
  among ``WINDOW`` neighbours are picked.  This depends on nothing but the words
  themselves, so two copies of a passage of ``RUN_WORDS + WINDOW - 1`` words share
  a run wherever they stand, and the picked runs leave no gap between them.

Letter case and punctuation don't matter.  In scripts that put no blanks between
words each character stands alone, and two or four of them count as one word.

Null and empty texts stay as they are.  Rows that repeat an id and its text
count as one document.  Rows without an id come first in the order.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm import text as words_of

RUN_WORDS = 20
LONGEST = 20
WINDOW = 20  # at most RUN_WORDS, or picked runs would leave gaps

ENDS = np.isin(np.arange(256), list(b".!?\n"))
# Marks outside ASCII that end a sentence.
END_MARKS = ("\u0589\u061d\u061e\u061f\u06d4\u0700\u0701\u0702\u0964\u0965\u0f0d\u0f0e\u104a\u104b\u1362\u1367\u1368\u17d4\u17d5\u1803\u1809"
             "\u2028\u2029\u203c\u203d\u2047\u2048\u2049\u3002\ufe12\ufe15\ufe16\ufe52\ufe56\ufe57\uff01\uff0e\uff1f\uff61")
# First and last character of scripts without blanks between words, and how many quarters of a word a character counts.
WORD = 4
UNSPACED = [(0x0E00, 0x0FFF, 1), (0x1000, 0x109F, 1), (0x1780, 0x17FF, 1), (0x1950, 0x19DF, 1), (0x1A20, 0x1AAF, 1),
            (0x3005, 0x3007, 2), (0x3040, 0x30FF, 2), (0x31F0, 0x31FF, 2), (0x3400, 0x4DBF, 2), (0x4E00, 0x9FFF, 2),
            (0xF900, 0xFAFF, 2), (0xFF66, 0xFF9F, 2), (0x20000, 0x3FFFF, 2)]
PART, BETWEEN, END = 0, 8, 9


def character_kinds() -> np.ndarray:
    """For every character: part of a longer word, between words, end of a sentence, or the quarters of a word that it counts."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for first, last, quarters in UNSPACED:
        kinds[first:last + 1] = quarters
    for code in range(128, 0x20000):
        if unicodedata.category(chr(code))[0] in "PZ":
            kinds[code] = BETWEEN
    kinds[[ord(c) for c in END_MARKS]] = END
    return kinds


KINDS = character_kinds()


def split(texts: pa.Array) -> tuple[words_of.Words, np.ndarray, np.ndarray]:
    """The words of ``texts``, the quarters that each counts, and how many sentences ended before it."""
    data, offsets = words_of.buffer(texts)
    inside, ends = words_of.ALPHANUMERIC[data], ENDS[data]
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    code = data[lead].astype(np.int64) & (0x7F >> size)
    for k in range(1, 4):
        code = np.where(k < size, code << 6 | data[np.minimum(lead + k, len(data) - 1)] & 0x3F, code)
    kind = KINDS[code]
    for k in range(4):
        inside[(lead + k)[(kind >= BETWEEN) & (k < size)]] = False
    ends[lead[kind == END]] = True
    alone = (kind != PART) & (kind < BETWEEN)
    found = words_of.words_within(data, offsets, inside, np.concatenate((lead[alone], (lead + size)[alone])))
    quarters = np.full(len(found.start), WORD)
    quarters[np.searchsorted(found.start, lead[alone])] = kind[alone]
    return found, quarters, np.cumsum(ends)[found.start]


def smallest(values: np.ndarray, size: int, pick: np.ufunc = np.minimum) -> np.ndarray:
    """The smallest of every ``size`` consecutive values, or what else ``pick`` takes of two."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def picked(hashes: np.ndarray, doc: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Indexes of the runs that have the smallest hash of some ``window`` consecutive ones of their text."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    least = smallest(hashes, window)
    least[doc[window - 1:] != doc[:len(least)]] = 0  # not within one text
    around = np.concatenate((np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)))
    return np.flatnonzero(smallest(around, window, np.maximum) == hashes)


def runs(texts: pa.Array, run_words: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, first byte, byte after) of every run, in the order of the texts."""
    found, quarters, ends = split(texts)
    n = len(found.doc)
    if not n:
        none = np.empty(0, np.int64)
        return none, none.astype(np.uint64), none, none
    before = np.concatenate(([0], np.cumsum(quarters)))  # quarters of a word before each word, and in all
    hashes = words_of.RangeHash(found.hash)

    new = np.concatenate(([True], (np.diff(ends) > 0) | (np.diff(found.doc) > 0)))
    piece = (before[:-1] - np.maximum.accumulate(np.where(new, before[:-1], 0))) // (LONGEST * WORD)
    first = np.flatnonzero(new | (np.diff(piece, prepend=0) > 0))
    after = np.append(first[1:], n)
    last = np.maximum(np.searchsorted(before[after], before[first] + run_words * WORD), np.arange(len(first)) + 1)
    whole = last < len(first)
    first, last = first[whole], last[whole]
    after = after[last]

    anywhere = np.arange(np.searchsorted(before, before[-1] - run_words * WORD, side="right"))
    reach = np.searchsorted(before, before[anywhere] + run_words * WORD)
    within = found.doc[reach - 1] == found.doc[anywhere]
    anywhere, reach = anywhere[within], reach[within]
    some = picked(hashes(anywhere, reach), found.doc[anywhere])

    first, after = np.concatenate((first, anywhere[some])), np.concatenate((after, reach[some]))
    same = found.doc[after - 1] == found.doc[first]
    first, after = first[same], after[same]
    order = np.argsort(first, kind="stable")
    first, after = first[order], after[order]
    doc = found.doc[first]
    # A run reaches up to the next word, so that no punctuation is left over.
    next_start = np.append(found.start, len(found.data))[after]
    stop = np.minimum(next_start, found.offsets[doc + 1])
    return doc, hashes(first, after), found.start[first] - found.offsets[doc], stop - found.offsets[doc]


def repeated_runs(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """(id, version, start, stop): byte ranges of all runs that occurred before."""
    def find(texts: pa.Array) -> list[pa.Array]:
        doc, run, start, stop = runs(texts)
        bounds = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
        each = pa.StructArray.from_arrays([words_of.signed(run), pa.array(start, pa.int32()), pa.array(stop, pa.int32())],
                                          ["run", "start", "stop"])
        return [pa.ListArray.from_arrays(pa.array(bounds), each)]

    found = (words_of.per_text(words_of.identified(docs, text, doc_id), find, "runs array<struct<run:long,start:int,stop:int>>",
                               "text", keep=["id", "version"])
             .select("row.*", F.explode("runs").alias("r")).select("id", "version", "r.*"))
    first = F.first(F.struct("id", "version", "stop")).over(Window.partitionBy("run").orderBy("id", "version", "start"))
    found = found.withColumn("first", first)
    # Where a text goes on repeating itself, the next place can overlap the first, which stays whole.
    own = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    start = F.when(own, F.greatest("start", "first.stop")).otherwise(F.col("start"))
    return found.select("id", "version", start.alias("start"), "stop").where("start < stop")


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each document as ``row``, its ``text`` without repeated runs, and ``removed``: their byte ranges in the old text."""
    cuts = (repeated_runs(docs, text, doc_id).groupBy("id", "version")
            .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("cuts")))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).select(
        "row", *words_of.identity(F.col("row")[text], F.col("row")[doc_id]))
    joined = rows.join(cuts, rows["id"].eqNullSafe(cuts["id"]) & (rows["version"] == cuts["version"]), "left").select(
        "row", F.coalesce("cuts", F.array().cast("array<struct<start:int,stop:int>>")).alias("cuts"))
    at = docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(0).field(at).to_pylist()
            removed = batch.column(1).to_pylist()
            for k, ranges in enumerate(removed):
                if ranges:
                    removed[k] = merged = merge([(r["start"], r["stop"]) for r in ranges])
                    bodies[k] = without(bodies[k], merged)
            removed = [[{"start": a, "stop": b} for a, b in ranges] for ranges in removed]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bodies, pa.string()), pa.array(removed, batch.column(1).type)],
                                             names=["row", "text", "removed"])

    return joined.mapInArrow(cut, rows.select("row", F.lit(None).cast("string").alias("text"), F.array().cast(
        "array<struct<start:int,stop:int>>").alias("removed")).schema)


def merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, stop in ranges:
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def without(body: str, ranges: list[tuple[int, int]]) -> str:
    """``body`` without the given byte ranges."""
    data = body.encode()
    edges = [0, *(x for pair in ranges for x in pair), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
