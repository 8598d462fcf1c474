"""Words of whole Arrow batches as numpy arrays.

Operators that look at every word of a corpus work on byte arrays instead of
Python strings: a batch of texts is one UTF-8 buffer, a word is a run of bytes
of a given class, and its 64-bit hash is a polynomial over those bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text bytes handled at once.  The arrays of one slice take about 40 times that in
# each Python worker, and an executor may have several workers per core.
SLICE_BYTES = 1 << 20

# The same where each slice's result is packed and sent on: large packs are smaller in all.
PACK_BYTES = 2 << 20

_BYTE = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
UPPER = (_BYTE >= 65) & (_BYTE <= 90)
LETTER = UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
# Letters, digits and everything outside ASCII.
ALPHANUMERIC = LETTER | DIGIT
# Everything but blanks and the control characters from tab to carriage return.
NOT_SPACE = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base, and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


_made: dict[str, object] = {}
_job = ""


class Words(NamedTuple):
    """The words of some texts in order; positions are bytes within the buffer."""

    data: np.ndarray
    offsets: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.doc, np.arange(len(self.offsets)))


def beginnings(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the first ``size`` bytes of each longer word, in order; size 0: of every word."""
    if size:
        at = np.flatnonzero(found.end - found.start > size)
        power, inverse = _power(len(found.data) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[LOWER[found.data]] * power[:-1])))
        doc, hashes = found.doc[at], mix((sums[found.start[at] + size] - sums[found.start[at]]) * inverse[found.start[at]])
    else:
        doc, hashes = found.doc, found.hash
    order = np.lexsort((hashes, doc))
    return doc[order], hashes[order]


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` and the offset of each; null counts as empty."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, word_byte: np.ndarray = ALPHANUMERIC) -> Words:
    """Every run of ``word_byte`` bytes, hashed with A-Z in lower case."""
    data, offsets = buffer(texts)
    return words_within(data, offsets, word_byte[data])


def words_within(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Every run of bytes that are ``inside``, cut at the positions ``cuts`` too."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1
    power, inverse = _power(len(data))
    if len(start):
        terms = BYTE_VALUE[LOWER[data]]
        terms *= power
        terms *= inside
        hashes = mix(np.add.reduceat(terms, start) * inverse[start])
    else:
        hashes = np.empty(0, np.uint64)
    return Words(data, offsets, doc, start, end, hashes)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items, by its first item."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        total = total * _BASE + hashes[k:len(hashes) - length + 1 + k]
    return mix(total)


class RangeHash:
    """Hashes of any ranges [start, stop) of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = _power(len(values) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * power[:-1])))

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start] + (stop - start).astype(np.uint64))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Row ranges of about ``size`` bytes of text each; a longer text stands alone."""
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield slice(a, b)


def per_text(docs: DataFrame, compute: Callable[[pa.Array], list], fields: str, text: str = "text",
             keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` as a struct column ``row``, with what ``compute`` returns for each text in ``fields``.

    ``keep`` names the columns that ``row`` holds besides the text (default:
    all).  As they lie in a struct, their names may equal any new column's.
    """
    names = list(docs.columns) if keep is None else [*keep, text]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"))
    at = names.index(text)
    job = uuid.uuid4().hex
    schema = T.StructType([rows.schema["row"] if keep is None else
                           T.StructField("row", T.StructType(rows.schema["row"].dataType.fields[:-1])),
                           *T._parse_datatype_string(fields).fields])
    out = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_other_jobs(job)
        for batch in batches:
            row = batch.column(0)
            texts = pc.struct_field(row, [at])
            if keep is not None:
                columns = [pc.struct_field(row, [k]) for k in range(len(names) - 1)]
                row = pa.StructArray.from_arrays(columns, [row.type.field(k).name for k in range(len(names) - 1)])
            for part in slices(texts):
                yield pa.RecordBatch.from_arrays([row[part], *compute(texts[part])], names=out)

    return rows.mapInArrow(giving_back(run), schema)


def giving_back(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``, with Arrow's free memory given back when a task ends.

    Python workers stay for later tasks, and Arrow would keep in each what its largest task took.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return task


def forget_other_jobs(job: str) -> None:
    """Drop what ``once_per_worker`` made for another job, before this one needs the memory."""
    global _job
    if job != _job:
        _made.clear()
        _job = job


def once_per_worker(key: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in each Python worker and kept until another job starts or asks."""
    if key not in _made:
        _made.clear()
        _made[key] = make()
    return _made[key]


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as Spark's long."""
    return pa.array(hashes.view(np.int64))


def identity(text: Column, doc_id: Column) -> tuple[Column, Column]:
    """``id`` and ``version``, which tell documents apart even where an id repeats."""
    return doc_id.alias("id"), F.xxhash64(text).alias("version")


def identified(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """(id, version, text) of ``docs``."""
    return docs.select(*identity(F.col(f"`{text}`"), F.col(f"`{doc_id}`")), F.col(f"`{text}`").alias("text"))
