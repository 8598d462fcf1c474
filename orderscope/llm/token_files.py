"""Tokenised corpora as compact binary files, in the order of the documents' ids.

A file is a Parquet table.  Each row holds the token ids of some consecutive
documents as one Simple-8b sequence (``simple8b``) with its block offsets, and
which documents they are: their ids, their lengths and where the row's first
token stands in its part of the corpus.  Parts follow each other in id order,
so any document's place in the whole corpus is known without reading tokens.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm import simple8b
from orderscope.llm import text as words_of
from orderscope.llm.byte_pairs import ByteEncoder
from orderscope.llm.token_counts import tokenizer_json

FILE = ("part int, first long, doc_ids array<long>, lengths array<long>, n long, words binary, blocks binary, escaped binary")
FIELDS = ["part", "first", "doc_ids", "lengths", "n", "words", "blocks", "escaped"]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> None:
    """Write the token ids of every whole text, each followed by ``end_id``, to ``path``.

    Null and empty texts have the end id only.  Documents without an id come
    first; those that repeat an id follow each other.  ``tokenizer`` is a file
    on the machine that starts the job.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    job = uuid.uuid4().hex
    # The text's hash spreads documents that share an id, and puts them in a fixed order.
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.xxhash64(f"`{text}`").alias("version"),
                       F.col(f"`{text}`").alias("text"))
    rows = rows.repartitionByRange("id", "version").sortWithinPartitions("id", "version").select("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = words_of.once_per_worker(job, lambda: ByteEncoder(content.value))
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in words_of.slices(batch.column(1), words_of.PACK_BYTES):
                ids, ends = array("I"), [0]  # takes lists of numbers faster than numpy does
                for body in batch.column(1)[some].to_pylist():
                    ids.extend(encoder.encode(body))
                    ids.append(end_id)
                    ends.append(len(ids))
                lengths, packed = np.diff(ends), simple8b.pack(np.frombuffer(ids, np.uint32))
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), batch.column(0)[some]),
                    pa.array([lengths], pa.list_(pa.int64())), pa.array([packed.length], pa.int64()),
                    pa.array([packed.words.tobytes()]), pa.array([packed.blocks.astype(np.uint32).tobytes()]),
                    pa.array([packed.escaped.tobytes()])], names=FIELDS)
                first += packed.length

    rows.mapInArrow(run, FILE).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document: ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit numbers."""
    file = spark.read.schema(FILE).parquet(path)
    # One row per part, however large the corpus.
    sizes = dict(file.groupBy("part").agg(F.sum("n")).collect())
    parts = sorted(sizes)
    before = dict(zip(parts, np.cumsum([0, *(sizes[part] for part in parts)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                part, first, docs, lengths, n, words, blocks, escaped = (batch.column(c)[k] for c in range(len(FIELDS)))
                ids = simple8b.unpack(simple8b.Packed(n.as_py(), *(np.frombuffer(x.as_py(), kind) for x, kind in (
                    (words, np.uint64), (blocks, np.uint32), (escaped, np.uint64)))))
                ends = np.cumsum(lengths.values.to_numpy())
                starts = np.concatenate(([0], ends[:-1]))
                data = ids.astype("<u4").tobytes()
                offsets = pa.array(np.concatenate((starts, ends[-1:])) * 4, pa.int64())
                each = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(starts + (first.as_py() + before[part.as_py()])),
                                                  each.cast(pa.binary())], names=["doc_id", "start", "ids"])

    return file.mapInArrow(run, "doc_id long, start long, ids binary")
