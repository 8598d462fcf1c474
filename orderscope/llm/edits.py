"""Edit distance within a band, bit-parallel over Python's long integers."""

from __future__ import annotations

from collections.abc import Sequence


def edits_within(a: Sequence, b: Sequence, limit: int) -> int | None:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; None beyond ``limit``.

    One integer holds the vertical differences of the 2 * limit + 1 cells of a
    column that lie around the diagonal (Hyyrö's banded form of Myers'
    algorithm), so a step costs a few integer operations, whatever the band.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > limit:
        return None
    if not a or not limit:
        return len(b) if len(b) <= limit and not a else 0 if list(a) == list(b) else None
    # Cell r of column j stands for row j - limit + r of the table; bit 2 * limit is its lowest cell.
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << (i + limit)
    width = 2 * limit + 1
    full = (1 << width) - 1
    top = 1 << 2 * limit
    plus, minus = full >> limit << limit, 0  # vertical differences of column 0: rows 1, 2, ...
    last = len(a) - 1
    score = min(limit, len(a))  # value of the lowest cell of the band that lies in the table
    for j, x in enumerate(b):
        match = places.get(x, 0) >> j & full
        zero = ((match & plus) + plus ^ plus | match | minus) & full
        right_plus = (minus | ~(zero | plus)) & full
        right_minus = zero & plus
        if j + limit <= last:
            score += not zero & top
        else:
            edge = last - j + limit
            score += (right_plus >> edge & 1) - (right_minus >> edge & 1)
        plus = (right_minus | ~(zero >> 1 | right_plus)) & full
        minus = zero >> 1 & right_plus
    return score if score <= limit else None
