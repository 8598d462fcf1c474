"""Hard negatives: for each anchor and each of its nearest rows of the same label, the nearest rows of other labels
that score a little lower.

All searches are threshold joins: find every row whose inner product with an
anchor reaches a threshold.  A block of anchors is indexed by segments of
dimensions, the weakest first.  Segments that, by their norm, can't lift any
vector to the threshold stay out of an anchor's index.  A scan adds up partial
scores from the strongest segment on and drops rows and pairs whose remaining
norms can't make up for what is missing; only the rest is scored exactly.

Thresholds start high, which prunes most pairs.  Anchors whose windows don't
fill are searched again with a lower one, down to the window's own limit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.best import Best
from orderscope.llm.storage import written
from orderscope.session import shared_dir

# Anchors indexed and broadcast at once, vectors in a row of the file, and dimensions in a segment.
ANCHOR_BLOCK = 2_048
VECTOR_BLOCK = 1_024
SEGMENT = 8

# First thresholds: for rows of the same label as a share of the anchor's own squared norm, and for negatives as a
# percentage of the positive's score.
FIRST_SHARE = 0.25
FIRST_PERCENT = 95

LOWEST, HIGHEST = -(1 << 61), 1 << 61

FILE = "size int, ids binary, labels binary, vectors binary"
WINDOWS = "array<struct<low long, high long>>"


def labelled_vectors(rows: DataFrame, is_anchor: Column, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, v, anchor) with each component x as floor(scale * x), of the rows that have all of them."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
                        F.col(f"`{vector}`").cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & finite)
            .withColumn("v", F.transform("v", lambda x: F.floor(x * scale))))


def write_vectors(vectors: DataFrame, path: str) -> DataFrame:
    """The vectors as matrices of up to ``VECTOR_BLOCK`` rows of one length."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(k).to_numpy() for k in (0, 1))
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                same = np.flatnonzero(sizes == size)
                for at in range(0, len(same), VECTOR_BLOCK):
                    rows = same[at:at + VECTOR_BLOCK]
                    matrix = batch.column(2).take(pa.array(rows)).flatten().to_numpy()
                    yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *(pa.array([x.astype(np.int64).tobytes()])
                                                      for x in (ids[rows], labels[rows], matrix))], names=["size", "ids", "labels", "vectors"])

    vectors.select("id", "label", "v").mapInArrow(pack, FILE).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


class SegmentIndex:
    """Which anchors index which segments of dimensions, given that only pairs scoring ``threshold`` count."""

    def __init__(self, anchors: np.ndarray, threshold: np.ndarray, longest: float):
        self.order = np.argsort((anchors.astype(np.float64) ** 2).sum(axis=0), kind="stable")
        self.anchors = anchors[:, self.order].astype(np.float64)
        self.cuts = [*range(0, anchors.shape[1], SEGMENT), anchors.shape[1]]
        self.before = self.norms(self.anchors)
        # Left out: leading segments that together can't reach the threshold with any vector.
        self.lists = [np.flatnonzero(self.before[:, s + 1] * longest * (1 + 1e-9) >= threshold) for s in range(len(self.cuts) - 1)]

    def norms(self, rows: np.ndarray) -> np.ndarray:
        """Norm of all dimensions before each cut, rounded up."""
        sums = np.concatenate((np.zeros((len(rows), 1)), np.cumsum(rows ** 2, axis=1)), axis=1)
        return np.sqrt(sums[:, self.cuts]) * (1 + 1e-9)

    def candidates(self, vectors: np.ndarray, threshold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, anchor) pairs that may score ``threshold`` or more; no other pair does."""
        rows = vectors[:, self.order].astype(np.float64)
        before, live = self.norms(rows), np.arange(len(rows))
        partial = np.zeros((len(rows), len(threshold)))
        slack = 1e-9 * self.before[:, -1] * before[:, -1].max(initial=0)  # what rounding may hide
        for s in reversed(range(len(self.lists))):
            indexed = self.lists[s]
            part = slice(self.cuts[s], self.cuts[s + 1])
            if len(indexed) == len(threshold):
                partial += rows[:, part] @ self.anchors[:, part].T
            elif len(indexed):
                partial[:, indexed] += rows[:, part] @ self.anchors[indexed, part].T
            if s in (len(self.lists) // 2, 0):
                # What is left of an anchor: all up to its first indexed segment, or up to here.
                left = np.minimum(s, self.first_indexed) if s else self.first_indexed
                left = np.maximum(left, s)
                bound = partial + before[:, left] * self.before[np.arange(len(threshold)), left] + slack
                if s:
                    some = (bound >= threshold).any(axis=1)
                    rows, before, live, partial = rows[some], before[some], live[some], partial[some]
                else:
                    row, anchor = np.nonzero(bound >= threshold)
                    return live[row], anchor
        raise AssertionError("a vector has at least one segment")

    @property
    def first_indexed(self) -> np.ndarray:
        """Each anchor's first indexed segment; all after it are indexed too."""
        first = np.full(len(self.anchors), len(self.lists))
        for s in reversed(range(len(self.lists))):
            first[self.lists[s]] = s
        return first


class Anchors(NamedTuple):
    """A block of anchors of one length: what to search for each, within which limits."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # by anchor and window
    high: np.ndarray


class Search:
    """The k best rows so far in every window of a block of anchors."""

    def __init__(self, anchors: Anchors, same_label: bool, longest: float, k: int):
        self.anchors, self.same_label = anchors, same_label
        self.windows = anchors.low.shape[1]
        self.best = Best(anchors.low.size, k)
        self.index = SegmentIndex(anchors.vectors, anchors.low.min(axis=1), longest)

    def scan(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        at = self.anchors
        # A full window needs no more than to beat its kth score.
        threshold = np.maximum(at.low, self.best.lowest.reshape(at.low.shape)).min(axis=1)
        row, anchor = self.index.candidates(vectors, threshold)
        fits = ((labels[row] == at.labels[anchor]) == self.same_label) & (ids[row] != at.ids[anchor])
        row, anchor = row[fits], anchor[fits]
        for part in range(0, len(row), 100_000):
            r, a = row[part:part + 100_000], anchor[part:part + 100_000]
            score = np.einsum("ij,ij->i", vectors[r], at.vectors[a])
            for w in range(self.windows):
                inside = (score >= at.low[a, w]) & (score <= at.high[a, w])
                self.best.offer(a[inside] * self.windows + w, score[inside], ids[r[inside]])


def _blocks(wanted: DataFrame) -> Iterator[dict[int, Anchors]]:
    """Anchors by length of vector, ``ANCHOR_BLOCK`` at a time."""
    def block(rows: list) -> dict[int, Anchors]:
        out = {}
        for size in {len(row.v) for row in rows}:
            some = [row for row in rows if len(row.v) == size]
            width = max(len(row.windows) for row in some)
            limits = np.array([[*row.windows, *[(HIGHEST, LOWEST)] * (width - len(row.windows))] for row in some], np.int64)
            out[size] = Anchors(np.array([row.id for row in some]), np.array([row.label for row in some]),
                                np.array([row.v for row in some], np.int64), limits[..., 0], limits[..., 1])
        return out

    rows: list = []
    for row in wanted.select("id", "label", "v", "windows").toLocalIterator():
        rows.append(row)
        if len(rows) == ANCHOR_BLOCK:
            yield block(rows)
            rows = []
    if rows:
        yield block(rows)


HITS = "anchor_id long, window int, vec_id long, score long"


def _search(file: DataFrame, wanted: DataFrame, same_label: bool, longest: float, k: int) -> DataFrame:
    """The ``k`` best rows in each window of ``wanted`` (id, label, v, windows), as ``HITS`` with their rank."""
    spark = file.sparkSession
    place = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    found = [spark.createDataFrame([], f"{HITS}, rank int")]
    for block in _blocks(wanted):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searches = {size: Search(anchors, same_label, longest, k) for size, anchors in shared.value.items()}
            for batch in batches:
                for size, *arrays in zip(*(batch.column(c) for c in range(4))):
                    if search := searches.get(size.as_py()):
                        ids, labels, vectors = (np.frombuffer(x.as_py(), np.int64) for x in arrays)
                        search.scan(ids, labels, vectors.reshape(len(ids), -1))
            for search in searches.values():
                slot, ids, score = search.best.rows()
                anchor, window = np.divmod(slot, search.windows)
                yield pa.RecordBatch.from_arrays([pa.array(search.anchors.ids[anchor]), pa.array(window.astype(np.int32)), pa.array(ids),
                                                  pa.array(score)], names=["anchor_id", "window", "vec_id", "score"])

        ranked = file.mapInArrow(run, HITS).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        found.append(written(ranked))
    return reduce(DataFrame.union, found)


def fill_windows(file: DataFrame, anchors: DataFrame, levels: Sequence[Column], same_label: bool, longest: float, k: int) -> DataFrame:
    """The ``k`` best rows in each window, or all if there are fewer.

    ``levels`` give the anchors' windows with ever lower limits.  An anchor
    whose windows all hold ``k`` rows is done: lower limits add nothing better.
    """
    found, pending = [], anchors
    for number, windows in enumerate(levels, 1):
        wanted = pending.withColumn("windows", windows.cast(WINDOWS))
        hits = _search(file, wanted, same_label, longest, k)
        if number < len(levels):
            full = (hits.groupBy(F.col("anchor_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
                    .join(wanted.select("id", F.size("windows").alias("windows")), "id").where(F.col("n") == k * F.col("windows")).select("id"))
            full = written(full)
            pending = pending.join(full, "id", "left_anti")
            hits = hits.join(full.withColumnRenamed("id", "anchor_id"), "anchor_id", "left_semi").select(hits.columns)
        found.append(hits)
    return reduce(DataFrame.union, found)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows of other
    labels that score from ``percent`` % to 100 % of the positive.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; scores are inner products with the anchor, and equal
    ones rank by smaller id.  Rows without an id, a label or a finite vector
    take no part; vectors are only compared with those of their own length.
    ``is_anchor`` is a condition on the input's columns.
    """
    spark = vectors.sparkSession
    rows = labelled_vectors(vectors, is_anchor, vec_id, vector, label, scale)
    file = write_vectors(rows, f"{shared_dir(spark)}/labelled-vectors-{uuid.uuid4().hex}")
    norm = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    longest = float(rows.agg(F.max(norm)).first()[0] or 0) ** 0.5
    anchors = written(rows.where("anchor").select("id", "label", "v"))

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    anything = [F.array(window(low, F.lit(HIGHEST))) for low in (norm * FIRST_SHARE, F.lit(LOWEST))]
    nearest = fill_windows(file, anchors, anything, True, longest, positives)
    nearest = written(nearest.select(F.col("anchor_id").alias("id"), (F.col("rank") - 1).alias("window"),
                                     F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = nearest.groupBy("id").agg(F.transform(F.array_sort(F.collect_list(F.struct("window", "positive_score"))),
                                                   lambda x: x["positive_score"]).alias("scores"))

    def below(share: int) -> Column:
        """Whole scores from ``share`` % of each positive's up to it; none if that is negative."""
        return F.transform("scores", lambda p: window(F.call_function("div", p * share + 99, F.lit(100)), p))

    hits = fill_windows(file, written(anchors.join(scores, "id")), [below(FIRST_PERCENT), below(percent)], False, longest, negatives)
    return (hits.withColumnRenamed("anchor_id", "id").join(nearest, ["id", "window"])
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
