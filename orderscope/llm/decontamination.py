"""Benchmark passages within documents, found by a generalised suffix automaton.

The test items' words become one automaton whose states are the word
sequences that occur in any item.  A document streams through it: the state
always stands for the longest end of the text read so far that some item
contains, so every shared window shows up in a single pass, however many
items there are.

Rows with null or empty text have no words; items without words match
nothing; repeated items count once per id; an empty item table leaves every
document clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm import text as words_of

WINDOW = 10

# Item words in one automaton (about 100 MB).  Larger test sets take several passes.
BLOCK_WORDS = 100_000

HITS = "array<struct<word:int,start:int,end:int>>"


class ItemAutomaton:
    """Generalised suffix automaton of items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[object, np.ndarray]], window: int = WINDOW):
        self.vocabulary = np.unique(np.concatenate([h for _, h in items] or [np.empty(0, np.uint64)]))
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = [(item, np.searchsorted(self.vocabulary, h).tolist()) for item, h in items if len(h)]
        for _, word_ids in coded:
            state = 0
            for word in word_ids:
                state = self._extend(state, word)
        # State -> {window length: items}; shorter items are one window as a whole.
        self.windows: dict[int, dict[int, set]] = {}
        self.shortest = window
        for item, word_ids in coded:
            size = min(window, len(word_ids))
            self.shortest = min(self.shortest, size)
            for state, length in self._walk(word_ids):
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the state ``last`` of the item that is being added."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
            return new
        known = self.next[last][word]
        self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Part the sequences of ``known`` that also end elsewhere into a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[last] + 1)
        self.link[copy] = self.link[known]
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.link) - 1

    def _walk(self, word_ids: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest match that ends there."""
        state = length = 0
        for word in word_ids:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def matches(self, word_ids: list[int]) -> Iterator[tuple[int, int, set]]:
        """Every window in ``word_ids``: (first word, word after it, items that hold it)."""
        for at, (state, length) in enumerate(self._walk(word_ids), 1):
            if length < self.shortest:
                continue
            while state > 0:
                for size, items in self.windows.get(state, {}).items():
                    if size <= length:
                        yield at - size, at, items
                state = self.link[state]

    def find(self, texts: pa.Array) -> list[pa.Array]:
        """Per text: its number of words, the words inside any window, and the items found."""
        found = words_of.words(texts)
        place = np.searchsorted(self.vocabulary, found.hash)
        known = np.zeros(len(found.hash), bool)
        if len(self.vocabulary):
            known = self.vocabulary[np.minimum(place, len(self.vocabulary) - 1)] == found.hash
        # A window holds item words only: just runs of those, within a text, go through the automaton.
        cut = np.flatnonzero((np.diff(known) != 0) | (np.diff(found.doc) != 0)) + 1
        begin = np.concatenate(([0], cut)).astype(np.int64)
        stop = np.concatenate((cut, [len(known)])).astype(np.int64)
        hit = np.zeros(len(known), bool)
        items: dict[int, set] = {}
        if len(known):
            long_enough = known[begin] & (stop - begin >= self.shortest)
            for a, b in zip(begin[long_enough].tolist(), stop[long_enough].tolist()):
                for first, after, ids in self.matches(place[a:b].tolist()):
                    hit[a + first:a + after] = True
                    items.setdefault(int(found.doc[a]), set()).update(ids)
        first_word = found.first()
        hits: list[list[dict]] = [[] for _ in range(len(texts))]
        for k in np.flatnonzero(hit).tolist():
            doc = found.doc[k]
            hits[doc].append({"word": int(k - first_word[doc]), "start": int(found.start[k] - found.offsets[doc]),
                              "end": int(found.end[k] - found.offsets[doc])})
        hit_type = pa.list_(pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(np.diff(first_word)), pa.array(hits, hit_type),
                pa.array([sorted(items.get(k, ())) for k in range(len(texts))], pa.list_(pa.string()))]


def item_blocks(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[ItemAutomaton]:
    """Automata of up to ``BLOCK_WORDS`` item words each (one at least)."""
    block: list[tuple[str, np.ndarray]] = []
    size = 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(item_id).isNotNull())
    for key, body in rows.toLocalIterator():
        hashes = words_of.words(pa.array([body], pa.string())).hash
        block.append((key, hashes))
        size += len(hashes)
        if size >= BLOCK_WORDS:
            yield ItemAutomaton(block, window)
            block, size = [], 0
    if block or not size:
        yield ItemAutomaton(block, window)


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """Each document as ``row`` with ``n_words``, ``hits`` (words inside a window) and ``items``.

    A window is ``window`` consecutive words of an item, or a whole shorter
    item.  Words are runs of letters, digits and characters outside ASCII,
    in lower case.  ``hits`` gives each word's number and byte range.
    """
    spark = docs.sparkSession
    found = None
    for automaton in item_blocks(items, item_id, item_text, window):
        shared = spark.sparkContext.broadcast(automaton)

        def find(texts: pa.Array, shared=shared) -> list[pa.Array]:
            return shared.value.find(texts)

        fields = f"n_words long, hits {HITS}, items array<string>"
        if found is None:
            found = words_of.per_text(docs, find, fields, text)
        else:
            again = words_of.per_text(found.select("row.*", F.struct("hits", "items").alias("__before")), find, fields, text)
            merged = again.select(
                again["row"].dropFields("__before").alias("row"), "n_words",
                F.array_union("row.__before.hits", "hits").alias("hits"),
                F.array_union("row.__before.items", "items").alias("items"))
            found = merged
    if keep is not None:
        found = found.withColumn("row", F.struct(*(F.col("row")[c].alias(c) for c in keep)))
    return found


def _without_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """The texts without the stretch of each run of neighbouring hit words."""
    out = texts.to_pylist()
    for k in np.flatnonzero(hits.value_lengths().to_numpy(zero_copy_only=False) > 0).tolist():
        body, kept, at, before = out[k].encode(), [], 0, None
        for hit in hits[k].as_py():
            if before is not None and hit["word"] == before + 1:
                at = hit["end"]
            else:
                kept.append(body[at:hit["start"]])
                at = hit["end"]
            before = hit["word"]
        kept.append(body[at:])
        out[k] = b"".join(kept).decode()
    return pa.array(out, pa.string())


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages they share with ``items``.

    Stretches made of item windows leave the text.  A document goes as a whole
    when they cover more than ``max_coverage`` of its words.  Others, null and
    empty texts included, stay as they are.
    """
    found = find_leaks(docs, items, text, item_id, item_text, window)
    found = found.where(F.size("hits") <= F.lit(max_coverage) * F.col("n_words")).select(
        "row", F.array_sort("hits").alias("hits"))
    names = list(docs.columns)
    at = names.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            columns[at] = _without_hits(columns[at], batch.column(1))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return found.mapInArrow(words_of.giving_back(clean), docs.schema)
