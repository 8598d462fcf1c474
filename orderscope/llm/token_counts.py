"""Exact token counts of documents for a given tokenizer, without a shuffle of words.

A tokenizer that splits at white space gives every word the same tokens
wherever it stands, so a document's count is the sum over its words.  Word
lengths come from two tiers: a broadcast table of the corpus's most frequent
words, and a cache in each Python worker that the tokenizer itself fills.

Null and empty texts have 0 tokens.  Special strings inside texts are handled
as the tokenizer does by default.
"""

from __future__ import annotations

import heapq
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderscope.llm import text as words_of

# Words in the broadcast table, and those that each task proposes for it.
FREQUENT_WORDS = 32_768
WORDS_PER_TASK = 4_096

# Words that a worker remembers before it starts anew, and the longest of them.
CACHED_WORDS = 500_000
LONGEST_CACHED = 200

# White space to Python's split() but not to tokenizers: such texts are encoded whole.
ODD_SPACE = re.compile("[\x1c-\x1f]")


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, from a path on the machine that starts the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of all texts, counted without shuffling the words.

    Each task counts its own texts and proposes its ``WORDS_PER_TASK`` most
    frequent words; only these are added up.
    """
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for body in batch.column(0).to_pylist():
                counts.update((body or "").split())
            if len(counts) > 4 * CACHED_WORDS:
                counts = Counter(dict(counts.most_common(CACHED_WORDS)))
        best = heapq.nlargest(WORDS_PER_TASK, ((n, w) for w, n in counts.items() if len(w) <= LONGEST_CACHED))
        yield pa.RecordBatch.from_arrays([pa.array([w for _, w in best], pa.string()),
                                          pa.array([n for n, _ in best], pa.int64())], names=["word", "n"])

    best = (docs.select(text).mapInArrow(propose, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS))
    return [row.word for row in best.select("word").collect()]


class WordLengths(dict):
    """Token count per word: the frequent ones from the start, others as they turn up."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer = tokenizer
        self.frequent = frequent

    def __missing__(self, word: str) -> int:
        n = self.encoded(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) > CACHED_WORDS + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n

    def encoded(self, body: str) -> int:
        return len(self.tokenizer.encode(body, add_special_tokens=False).ids)

    def count(self, body: str | None) -> int:
        if not body:
            return 0
        if ODD_SPACE.search(body):
            return self.encoded(body)
        words = body.split()
        if len(words) == 1:
            return self[words[0]]
        return sum(itemgetter(*words)(self)) if words else 0


def _word_lengths(tokenizer: str, frequent: dict[str, int]) -> WordLengths:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordLengths(Tokenizer.from_str(tokenizer), frequent)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document as ``row`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    ``tokenizer`` is the path of a tokenizer file that splits at white space
    and drops it.  No begin, end or padding tokens are added or counted.
    """
    content = tokenizer_json(tokenizer)
    own = WordLengths(Tokenizer.from_str(content), {})
    own.tokenizer.no_truncation()
    own.tokenizer.no_padding()
    shared = docs.sparkSession.sparkContext.broadcast(
        (own.tokenizer.to_str(), {word: own[word] for word in frequent_words(docs, text)}))

    job = uuid.uuid4().hex

    def count(texts: pa.Array) -> list[pa.Array]:
        lengths = words_of.once_per_worker(job, lambda: _word_lengths(*shared.value))
        sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        return [sizes, pa.array([lengths.count(body) for body in texts.to_pylist()], pa.int64())]

    return words_of.per_text(docs, count, "n_bytes long, n_tokens long", text, keep)
