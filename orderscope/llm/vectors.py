"""Exact nearest vectors by inner product over a vector-approximation file.

The file holds, for blocks of vectors, a byte per component (its cell on a grid
over the block's range) beside the exact values.  A search scans the cells,
which bound every inner product from above and below.  It then reads exact
vectors in the order of their upper bounds, until the next bound lies below
the kth score found: from there on no vector can change the result.

Vectors that are null, empty or hold null or non-finite components take no
part, nor do rows without an id.  Vectors are only compared with queries of
their own length.  Equal scores rank by smaller id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.session import shared_dir

CELLS = 255

# Queries answered in one scan of the file, and vectors in one of its rows.
QUERY_BLOCK = 2_048
VECTOR_BLOCK = 1_024

FILE = "ids binary, size int, low double, step double, cells binary, exact binary"


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """(id, vector) with each component x as floor(scale * x), of the rows that take part."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & (F.size("v") > 0) & finite)
            .select("id", F.transform("v", lambda x: F.floor(x * scale)).alias("v")))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) for each length of vector in the batch."""
    ids, vectors = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)


def write_approximations(vectors: DataFrame, path: str) -> DataFrame:
    """Write the vector-approximation file of (id, whole vector) rows to ``path``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, exact in _matrices(batch):
                for at in range(0, len(ids), VECTOR_BLOCK):
                    part = exact[at:at + VECTOR_BLOCK]
                    low = float(part.min())
                    step = max((float(part.max()) - low) / CELLS, 1e-9)
                    cells = ((part - low) / step).round().astype(np.uint8)
                    yield pa.RecordBatch.from_pylist([{
                        "ids": ids[at:at + VECTOR_BLOCK].astype(np.int64).tobytes(), "size": part.shape[1], "low": low,
                        "step": step, "cells": cells.tobytes(), "exact": part.astype(np.int64).tobytes()}], FILE_SCHEMA)

    vectors.mapInArrow(pack, FILE).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


FILE_SCHEMA = pa.schema([("ids", pa.binary()), ("size", pa.int32()), ("low", pa.float64()), ("step", pa.float64()),
                         ("cells", pa.binary()), ("exact", pa.binary())])


class Nearest:
    """The k best vectors seen so far for each query of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.rough = vectors.astype(np.float64)
        self.spread = np.abs(self.rough).sum(axis=1)
        self.best: list[list[tuple[int, int]]] = [[] for _ in ids]  # (-score, id), in order
        self.worst = np.full(len(ids), -np.inf)  # kth score, once there are k

    def scan(self, ids: np.ndarray, cells: np.ndarray, low: float, step: float, exact: np.ndarray) -> None:
        middle = self.rough @ (cells.T * step + low)
        # Half a cell, and what rounding of the sums may add.
        slack = self.spread * (step * 0.5000001) + 1e-9 * (np.abs(middle).max(axis=1, initial=0) + self.spread * abs(low)) + 1e-6
        upper = middle + slack[:, None]
        upper[self.ids[:, None] == ids] = -np.inf
        if len(ids) > self.k:  # a kth lower bound within this block also excludes vectors
            floor = np.partition(upper, -self.k, axis=1)[:, -self.k] - 2 * slack
        else:
            floor = np.full(len(self.ids), -np.inf)
        floor = np.maximum(floor, self.worst)
        query, vector = np.nonzero((upper >= floor[:, None]) & (upper > -np.inf))
        order = np.lexsort((-upper[query, vector], query))
        for q, v in zip(query[order].tolist(), vector[order].tolist()):
            if upper[q, v] >= self.worst[q]:
                self.add(q, int(ids[v]), int(self.vectors[q] @ exact[v]))

    def add(self, q: int, vec_id: int, score: int) -> None:
        best = self.best[q]
        best.append((-score, vec_id))
        best.sort()
        del best[self.k:]
        if len(best) == self.k:
            self.worst[q] = -best[-1][0]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id",
                       vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that meets ``is_query``.

    Returns query_id, rank (from 1), vec_id and score.  A row isn't compared
    with its own id.  ``is_query`` is a condition on the input's columns.
    Queries are sent to the scan in blocks of ``QUERY_BLOCK``.
    """
    spark = vectors.sparkSession
    file = write_approximations(whole_vectors(vectors, vec_id, vector, scale), f"{shared_dir(spark)}/vectors-{uuid.uuid4().hex}")
    queries = whole_vectors(vectors.where(is_query), vec_id, vector, scale)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    block: list = []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            found = found.union(_search(file, block, k))
            block = []
    if block:
        found = found.union(_search(file, block, k))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(file: DataFrame, queries: list, k: int) -> DataFrame:
    """Each task's ``k`` best vectors for every query."""
    by_size: dict[int, list] = {}
    for row in queries:
        by_size.setdefault(len(row.v), []).append(row)
    packed = {size: (np.array([r.id for r in rows], np.int64), np.array([r.v for r in rows], np.int64))
              for size, rows in by_size.items()}
    shared = file.sparkSession.sparkContext.broadcast(packed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = {size: Nearest(ids, vectors, k) for size, (ids, vectors) in shared.value.items()}
        for batch in batches:
            for row in batch.to_pylist():
                if row["size"] in nearest:
                    ids = np.frombuffer(row["ids"], np.int64)
                    nearest[row["size"]].scan(ids, np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1), row["low"],
                                              row["step"], np.frombuffer(row["exact"], np.int64).reshape(len(ids), -1))
        out = [(int(q), v, -s) for some in nearest.values() for q, best in zip(some.ids, some.best) for s, v in best]
        for at in range(0, len(out), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out[at:at + 10_000])],
                                             names=["query_id", "vec_id", "score"])

    return file.mapInArrow(run, "query_id long, vec_id long, score long")
