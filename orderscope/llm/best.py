"""The k best candidates of many queries at once."""

from __future__ import annotations

import numpy as np

NOTHING = np.int64(-1 << 62)


class Best:
    """A bounded heap per query, held as arrays: higher scores first, equal ones by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = np.full((queries, k), NOTHING)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    @property
    def lowest(self) -> np.ndarray:
        """Each query's kth score; no candidate below it can enter."""
        return self.score[:, -1]

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        enters = (score > self.score[query, -1]) | ((score == self.score[query, -1]) & (ids < self.id[query, -1]))
        query, score, ids = query[enters], score[enters], ids[enters]
        touched = np.unique(query)
        query = np.concatenate((query, np.repeat(touched, self.k)))
        score = np.concatenate((score, self.score[touched].ravel()))
        ids = np.concatenate((ids, self.id[touched].ravel()))
        order = np.lexsort((ids, -score, query))
        start = np.searchsorted(query[order], touched)  # each has its old k, so at least k
        top = order[(start[:, None] + np.arange(self.k)).ravel()]
        self.score[touched], self.id[touched] = score[top].reshape(-1, self.k), ids[top].reshape(-1, self.k)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of all that is held."""
        query, place = np.nonzero(self.score > NOTHING)
        return query, self.id[query, place], self.score[query, place]
