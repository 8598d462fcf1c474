"""Simple-8b coding of whole numbers: as many as fit share a 64-bit word.

The top 4 bits of a word select how many numbers its other 60 bits hold, all of
one width.  Numbers are coded in blocks of ``BLOCK``; the offset of each
block's first word is kept, so any block can be decoded by itself and all of
them at once.  The last word of a block may hold zeros past its end.  Selector
0 is an escape: its word holds the place of a number of more than 60 bits in a
separate list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 256

# Numbers in a word, and the bits of each, by selector.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


class Packed(NamedTuple):
    """``length`` numbers as words, with the first word of each block and the numbers that need an escape."""

    length: int
    words: np.ndarray
    blocks: np.ndarray
    escaped: np.ndarray


def pack(numbers: np.ndarray) -> Packed:
    numbers = numbers.astype(np.uint64)
    n, blocks = len(numbers), -(-len(numbers) // BLOCK)
    stride = BLOCK + COUNTS.max()  # zeros behind each block, for its last word
    padded = np.zeros((blocks, stride), np.uint64)
    padded[:, :BLOCK] = np.pad(numbers, (0, blocks * BLOCK - n)).reshape(blocks, BLOCK)
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    large = bits > 60
    escaped, padded[large] = padded[large], np.arange(np.count_nonzero(large), dtype=np.uint64)
    size = np.minimum(BLOCK, n - BLOCK * np.arange(blocks))

    # At every place: the selector that holds the most numbers, all of them narrow enough.
    bits, choice = bits.ravel(), np.zeros(blocks * stride, np.uint8)
    widest, reach = bits.copy(), 1
    for s in range(len(COUNTS) - 1, 0, -1):
        while reach < COUNTS[s]:
            step = min(reach, COUNTS[s] - reach)
            widest[:len(widest) - step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        # Held as 15 - s, so that the greatest is the one that holds the most.
        np.maximum(choice, (widest <= np.uint8(WIDTHS[s])).view(np.uint8) * np.uint8(15 - s), out=choice)
    # Then one word of every block at a time.
    place, open_, found = np.arange(blocks) * stride, np.arange(blocks), []
    end = place + size
    while len(open_):
        start = place[open_]
        selector = np.where(choice[start], 15 - choice[start], 0)
        found.append((start, selector))
        place[open_] = start + COUNTS[selector]
        open_ = open_[place[open_] < end[open_]]
    start, selector = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.uint8))
    order = np.argsort(start, kind="stable")
    start, selector = start[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    flat = padded.ravel()
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        at, held = start[mine], words[mine]
        for k in range(COUNTS[s]):
            held |= flat[at + k] << np.uint64(k * WIDTHS[s])
        words[mine] = held
    return Packed(n, words, np.searchsorted(start, np.arange(blocks) * stride), escaped)


def unpack(packed: Packed) -> np.ndarray:
    words, blocks = packed.words, len(packed.blocks)
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    block = np.searchsorted(packed.blocks, np.arange(len(words)), side="right") - 1
    stride = BLOCK + COUNTS.max()
    place = ends - COUNTS[selector]
    start = place - place[packed.blocks][block] + block * stride
    out = np.zeros(blocks * stride, np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        at, held, mask = start[mine], words[mine], np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[at + k] = held >> np.uint64(k * WIDTHS[s]) & mask
    escapes = start[selector == 0]
    out[escapes] = packed.escaped[out[escapes].astype(np.int64)]
    return out.reshape(blocks, stride)[:, :BLOCK].ravel()[:packed.length]
