"""Top-k integer inner product search within a block, using the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

from __future__ import annotations

import numpy as np

INITIAL_DEPTH = 8


class SortedLists:
    """An index over a block of vectors, with one list of rows per dimension, sorted by that component.

    Rows must be ordered by id, which is used to break ties, and their squared norms must be below 2 ** 53.
    """

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(vectors.T, axis=1)
        self.values = np.take_along_axis(vectors.T, self.rows, axis=1)
        # Within the norm bound, doubles represent every partial sum exactly, and they multiply faster than integers.
        self.vectors = vectors.astype(np.float64)

    def search(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
        """Return the top ``k`` ``eligible`` rows and their scores for each score range, plus the scan depth.

        Sorted access scans each list in the direction given by the query component's sign, and random access scores
        newly seen rows. No unseen row can exceed the threshold, the score of the last values read. A range is done
        when the threshold is strictly below its k-th score, so that no tie is missed, or below its minimum score.
        """
        n_rows = len(self.vectors)
        asc_dims = np.flatnonzero(query < 0)
        desc_dims = np.flatnonzero(query > 0 if query.any() else query == 0)
        weights = query.astype(np.float64)
        unseen = eligible.copy()
        top_k = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(min_scores)
        cutoffs, depth = min_scores.copy(), 0
        active_ranges = np.flatnonzero(min_scores <= max_scores)
        while len(active_ranges) and unseen.any():
            start = depth
            depth = min(max(INITIAL_DEPTH, 4 * depth), n_rows)
            seen = np.zeros(n_rows, bool)
            seen[self.rows[asc_dims, start:depth]] = seen[
                self.rows[desc_dims, n_rows - depth : n_rows - start]
            ] = True
            new_rows = np.flatnonzero(seen & unseen)
            unseen[new_rows] = False
            new_scores = (self.vectors[new_rows] @ weights).astype(np.int64)
            for i in active_ranges:
                hits = np.flatnonzero(
                    (new_scores >= cutoffs[i]) & (new_scores <= max_scores[i])
                )
                if len(hits):
                    rows, scores = (
                        np.concatenate(pair)
                        for pair in zip(top_k[i], (new_rows[hits], new_scores[hits]))
                    )
                    top_indices = np.lexsort((rows, -scores))[:k]
                    top_k[i] = rows[top_indices], scores[top_indices]
                    cutoffs[i] = (
                        scores[top_indices[-1]]
                        if len(top_indices) == k
                        else min_scores[i]
                    )
            threshold = (
                query[asc_dims] @ self.values[asc_dims, depth - 1]
                + query[desc_dims] @ self.values[desc_dims, -depth]
            )
            active_ranges = active_ranges[threshold >= cutoffs[active_ranges]]
        return top_k, depth
