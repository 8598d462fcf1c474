"""SentencePiece encoding and decoding of whole texts.

The model's pieces form an Aho-Corasick automaton.  As it reads a stretch of
text, the pieces that end at each position (the state's output and those
along its output links) relax the best score there, so one pass finds the
best segmentation.  For a unigram model that is the highest sum of piece
scores.  A BPE model's scores only rank its merges; there a piece may follow
another only if merging leaves the two side by side, which makes the path
unique and equal to the merges' result.  So for such a model the longest piece
at each place is tried first, and shorter ones only where that leads nowhere.
No piece goes on over a blank or a line break, so texts split there, and each
worker remembers the stretches it has seen.

Characters without a piece become byte pieces, so decoding gives every text
back exactly.  Null texts have null pieces, empty texts none.
"""

from __future__ import annotations

import string
import uuid
from array import array
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm import text as words_of

BLANK = "▁"

# A worker remembers the stretches used lately, up to twice this many and none that is longer, and pairs of pieces.
CACHED_STRETCHES = 250_000
CACHED_PAIRS = 500_000
LONGEST_CACHED = 100

# Marks that often follow a word; without them there are far fewer stretches to remember.
MARKS = string.punctuation


class Vocabulary(NamedTuple):
    """What encoding needs of a model: normal pieces with scores, byte pieces, and the text of every id."""

    pieces: list[tuple[str, int, float]]
    bytes: list[int]
    text: list[bytes]
    merges: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a model file on the machine that starts the job; it must have byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, by_byte, text = [], {}, []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            by_byte[int(piece[3:5], 16)] = k
            text.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            text.append(b"")
        else:
            pieces.append((piece, k, model.get_score(k)))
            text.append(piece.replace(BLANK, " ").encode())
    if len(by_byte) < 256:
        raise ValueError("the model has no byte pieces, so it can't give back every text")
    # Merge ranks are 0, -1, -2, ...; log probabilities aren't whole numbers.
    merges = all(score == int(score) for _, _, score in pieces)
    return Vocabulary(pieces, [by_byte[b] for b in range(256)], text, merges)


class Neighbours(dict):
    """Whether merging leaves two pieces side by side when they meet in a text; keys hold both ids, 32 bits each."""

    def __init__(self, pieces: list[tuple[str, int, float]]):
        super().__init__()
        self.score = {piece: score for piece, _, score in pieces}
        self.piece = {k: piece for piece, k, _ in pieces}

    def __missing__(self, pair: int) -> bool:
        if len(self) > CACHED_PAIRS:
            self.clear()
        first, second = self.piece[pair >> 32], self.piece[pair & 0xFFFFFFFF]
        self[pair] = apart = self.merged(first + second) == [first, second]
        return apart

    def merged(self, body: str) -> list[str]:
        """Merge the neighbours with the highest score, the first of equals, until none is a piece."""
        parts = list(body)
        while len(parts) > 1:
            scores = [self.score.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == float("-inf"):
                break
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts


class Encoder(dict):
    """Piece ids (as int32 bytes) per stretch of text."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.byte_ids = vocabulary.bytes
        pieces = [(piece.replace(BLANK, " "), k, score) for piece, k, score in vocabulary.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, k, score in pieces:
            self.automaton.add_word(piece, (len(piece), k, score))
        self.automaton.make_automaton()
        self.neighbours = Neighbours(pieces) if vocabulary.merges else None
        self.ids = {piece: k for piece, k, _ in pieces}
        # Length of the longest piece by its first four characters.
        self.reach = {piece[:4]: len(piece) for piece in sorted(self.ids, key=len)}
        # Whether a path of fitting neighbours always exists: every character of a piece is a piece itself.
        self.walks = vocabulary.merges and all(c in self.ids for piece in self.ids for c in piece)
        # Two characters that stand side by side in a piece; between any others a piece always ends.
        self.together = {piece[k:k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        # A character without pieces scores less than any piece.
        self.fallback = min((score for _, _, score in pieces), default=-1.0) - 10

    def __missing__(self, stretch: str) -> bytes:
        ids = self.older.pop(stretch, None)
        if ids is None:
            word = len(stretch.rstrip(MARKS))
            if 0 < word < len(stretch) and stretch[word - 1:word + 1] not in self.together:
                return self[stretch[:word]] + self[stretch[word:]]
            ids = array("i", self.walk(stretch) if self.walks else self.best(stretch)).tobytes()
        if len(stretch) <= LONGEST_CACHED:
            if len(self) >= CACHED_STRETCHES:
                self.older = dict(self)
                self.clear()
            self[stretch] = ids
        return ids

    def walk(self, stretch: str) -> list[int]:
        """Ids of the only segmentation whose neighbours all stay apart when merged."""
        ids, neighbours, reach, n = self.ids, self.neighbours, self.reach, len(stretch)
        path: list[tuple[int, int]] = []  # start and id of each piece so far; id -1: bytes
        closed = set()  # places from which no piece leads on
        at, before, end = 0, -1, min(n, reach.get(stretch[:4], 3))
        while at < n:
            while end > at:
                k = ids.get(stretch[at:end])
                if k is not None and end not in closed and (before < 0 or neighbours[before << 32 | k]):
                    break
                end -= 1
            else:
                if stretch[at] in ids:  # step back, and try a shorter piece there
                    closed.add(at)
                    end = at - 1
                    at, _ = path.pop()
                    before = path[-1][1] if path else -1
                    continue
                k, end = -1, at + 1
            path.append((at, k))
            at, before, end = end, k, min(n, end + reach.get(stretch[end:end + 4], 3))
        return [i for at, k in path for i in ([k] if k >= 0 else [self.byte_ids[b] for b in stretch[at].encode()])]

    def best(self, stretch: str) -> list[int]:
        """Ids of the segmentation with the highest score; longer last pieces win ties."""
        n = len(stretch)
        score = [0.0] + [float("-inf")] * n
        last: list[tuple[int, int]] = [(0, -1)] * (n + 1)  # length and id of the last piece; id -1: bytes, or none
        neighbours, unreached = self.neighbours, float("-inf")
        done = 0
        for end, (length, k, value) in self.automaton.iter(stretch):
            while done < end:  # positions up to here are final; cross characters that no piece covers
                done += 1
                if score[done] == unreached:
                    score[done], last[done] = score[done - 1] + self.fallback, (1, -1)
            start = end + 1 - length
            total = score[start] + value
            if total > score[end + 1] and (neighbours is None or last[start][1] < 0 or neighbours[last[start][1] << 32 | k]):
                score[end + 1], last[end + 1] = total, (length, k)
        while done < n:
            done += 1
            if score[done] == unreached:
                score[done], last[done] = score[done - 1] + self.fallback, (1, -1)
        ids: list[int] = []
        while n:
            length, k = last[n]
            ids.extend([k] if k >= 0 else [self.byte_ids[b] for b in reversed(stretch[n - 1].encode())])
            n -= length
        return ids[::-1]

    def encode(self, body: str) -> bytes:
        """A blank goes in front of the text, as the models are trained."""
        if not body:
            return b""
        first, *lines = (" " + body).split("\n")
        stretches = _stretches(first)
        for line in lines:
            stretches.append("\n")
            stretches.extend(_stretches(line))
        return b"".join(map(self.__getitem__, stretches))


def _stretches(line: str) -> list[str]:
    """``line`` cut before every blank that doesn't follow a blank."""
    if "  " not in line:
        first, *rest = line.split(" ")
        return [first, *(" " + word for word in rest)] if first else [" " + word for word in rest]
    out, blanks = [], ""
    for k, word in enumerate(line.split(" ")):
        if k:
            blanks += " "
        if word:
            out.append(blanks + word)
            blanks = ""
    return [*out, blanks] if blanks else out


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document as ``row`` with the ``pieces`` (ids) of its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    job = uuid.uuid4().hex

    def run(texts: pa.Array) -> list[pa.Array]:
        encoder = words_of.once_per_worker(job, lambda: Encoder(shared.value))
        coded = [None if body is None else encoder.encode(body) for body in texts.to_pylist()]
        ends = np.cumsum([0, *(len(c or b"") // 4 for c in coded)]).astype(np.int32)
        ids = pa.array(np.frombuffer(b"".join(c or b"" for c in coded), np.int32))
        return [pa.ListArray.from_arrays(pa.array(ends), ids, mask=pa.array([c is None for c in coded]))]

    return words_of.per_text(docs, run, "pieces array<int>", text, keep)


def decode(rows: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``rows`` with ``text`` put together from ``pieces``, in place of any column of that name.

    Ids outside the vocabulary have no text.  Bytes that form no character become U+FFFD.
    """
    # One folded literal, as hexadecimal digits: a piece may be a part of a character.
    table = F.split(F.lit(",".join(piece.hex() for piece in vocabulary.text)), ",")
    digits = F.array_join(F.transform(F.col(f"`{pieces}`"), lambda k: F.get(table, k)), "")
    whole = F.make_valid_utf8(F.unhex(digits).cast("string"))
    return rows.select(*(F.col(f"`{c}`") for c in rows.columns if c != text), F.substr(whole, F.lit(2)).alias(text))
