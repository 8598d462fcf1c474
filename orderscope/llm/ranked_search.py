"""The best documents for each of many short texts, ranked by their shared terms.

The search is reversed: the items are indexed, not the documents.  An inverted
index over a block of items is broadcast; each task streams its documents'
term counts through it, adds up the scores of the items that share a term, and
keeps a bounded heap of the best documents per item.  The heaps are merged at
the end.  A first pass counts how many documents hold each of the items' terms.

Terms are runs of ASCII letters and digits and of any other characters outside
ASCII, with A-Z in lower case.  Rare terms weigh more, repeats in a document
count less and less, and so do the terms of long documents.  All sums are whole
numbers, so results don't depend on how the documents are split up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from orderscope.llm import text as words_of
from orderscope.llm.best import Best
from orderscope.llm.storage import written

# Items in one index, and the characters of their texts: these bound what is broadcast and what a task holds.
BLOCK_ITEMS = 2_000
BLOCK_CHARS = 4_000_000

# (document, item) scores added up at once.
CELLS = 1_000_000

# Stand for all documents with terms, and for all their terms, among the counts of terms.
DOCUMENTS, LENGTH = -1, -2


class Index(NamedTuple):
    """The items' terms (sorted hashes) and, for each, the items that hold it: ``items[first[t]:first[t + 1]]``."""

    ids: pa.Array
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray


def index_items(ids: pa.Array, texts: pa.Array) -> Index:
    found = words_of.words(texts)
    pairs = np.unique(np.stack((found.hash, found.doc.astype(np.uint64))), axis=1)
    terms, first = np.unique(pairs[0], return_index=True)
    return Index(ids, terms, np.append(first, pairs.shape[1]), pairs[1].astype(np.int64))


def term_counts(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) for the given terms, by text, and the length of every text in terms."""
    found = words_of.words(texts)
    place = np.minimum(np.searchsorted(terms, found.hash), len(terms) - 1)
    known = terms[place] == found.hash
    pairs, times = np.unique(found.doc[known] * len(terms) + place[known], return_counts=True)
    return pairs // len(terms), pairs % len(terms), times, np.bincount(found.doc, minlength=len(texts))


def _statistics(docs: DataFrame, index: Index) -> dict[int, int]:
    """Documents that hold each term of the index (by place), and the totals of all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(index.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for some in words_of.slices(batch.column(0), words_of.PACK_BYTES):
                _, term, _, lengths = term_counts(batch.column(0)[some], shared.value)
                held += np.bincount(term, minlength=len(held))
                documents += int(np.count_nonzero(lengths))
                length += int(lengths.sum())
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([DOCUMENTS, LENGTH, *term], pa.int64()),
                                          pa.array([documents, length, *held[term]], pa.int64())], names=["term", "n"])

    return dict(docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())


def _search(docs: DataFrame, index: Index, k: int, item_type: str) -> DataFrame:
    """Each task's ``k`` best documents for every item of the index."""
    counts = _statistics(docs, index)
    documents, length = counts.get(DOCUMENTS, 0), counts.get(LENGTH, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(index.terms))],
                       np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        n_items, holders = len(index.ids), np.diff(index.first)
        best = Best(n_items, k)
        for batch in batches:
            for some in words_of.slices(batch.column(1), words_of.PACK_BYTES):
                ids = batch.column(0)[some]
                has_id, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
                doc, term, times, lengths = term_counts(batch.column(1)[some], index.terms)
                norm = 10 + 90 * lengths * documents // max(length, 1)
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
                # Cut between documents so that neither the scores nor the postings of a part exceed CELLS by much.
                work = np.cumsum(np.bincount(doc, holders[term], len(ids)) + n_items) // CELLS
                cuts = [0, *(np.flatnonzero(np.diff(work)) + 1).tolist(), len(ids)]
                for a, b in zip(cuts, cuts[1:]):
                    at = slice(*np.searchsorted(doc, (a, b)))
                    held = holders[term[at]]
                    place = np.arange(held.sum()) + np.repeat(index.first[term[at]] - (np.cumsum(held) - held), held)
                    scores = np.zeros((b - a) * n_items, np.int64)
                    np.add.at(scores, np.repeat((doc[at] - a) * n_items, held) + index.items[place], np.repeat(value[at], held))
                    scores = scores.reshape(b - a, n_items)
                    row, item = np.nonzero((scores > 0) & (scores >= best.lowest) & has_id[a:b, None])
                    best.offer(item, scores[row, item], ids[a:b][row])
        item, doc, score = best.rows()
        yield pa.RecordBatch.from_arrays([index.ids.take(pa.array(item)), pa.array(item), pa.array(doc), pa.array(score)],
                                         names=["item_id", "item", "doc_id", "score"])

    return docs.mapInArrow(run, f"item_id {item_type}, item long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items, as many at a time as one index may hold."""
    ids, texts, chars = [], [], 0
    for item_id, body in items.toLocalIterator():
        if ids and (len(ids) == BLOCK_ITEMS or chars + len(body) > BLOCK_CHARS):
            yield ids, texts
            ids, texts, chars = [], [], 0
        ids.append(item_id)
        texts.append(body)
        chars += len(body)
    if ids:
        yield ids, texts


def best_documents(docs: DataFrame, items: DataFrame, k: int, text: str = "text", doc_id: str = "doc_id",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank (from 1), doc_id and score (above 0).

    Equal scores rank by smaller id.  Items that repeat both id and text count
    once; those that share an id only are ranked each by themselves.  Items and
    documents without terms have no result.  Documents without an id count in
    the statistics but aren't returned.
    """
    corpus = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    wanted = items.select(F.col(f"`{item_id}`").alias("id"), F.col(f"`{item_text}`").alias("text")).where("text IS NOT NULL").distinct()
    kind = wanted.schema["id"].dataType.simpleString()
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = [docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for ids, texts in _blocks(wanted):
        index = index_items(pa.array(ids, to_arrow_type(wanted.schema["id"].dataType)), pa.array(texts, pa.string()))
        if len(index.terms):
            ranked = _search(corpus, index, k, kind).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            found.append(written(ranked.select("item_id", "rank", "doc_id", "score")))
    return reduce(DataFrame.union, found)
