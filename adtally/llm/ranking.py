"""The first rows of many groups, gathered piece by piece."""

import numpy as np


class Best:
    """The first `size` rows of each group: by score, highest first, then by id."""

    def __init__(self, size: int):
        self.size, self.rows = size, np.zeros((3, 0), np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([group, score, row_id])], axis=1)
        rows = rows[:, np.lexsort([rows[2], -rows[1], rows[0]])]
        first = np.flatnonzero(np.diff(rows[0], prepend=-1))
        place = np.arange(rows.shape[1]) - np.repeat(first, np.diff(np.append(first, rows.shape[1])))
        self.rows = rows[:, place < self.size]

    def last_scores(self, groups: int) -> np.ndarray:
        """Score of row number `size` of each group; 0 where it has fewer."""
        counts = np.bincount(self.rows[0], minlength=groups)
        full = np.flatnonzero(counts == self.size)
        out = np.zeros(groups, np.int64)
        out[full] = self.rows[1, np.cumsum(counts)[full] - 1]
        return out
