"""Vectorized byte-pair encoding (BPE) merges over batches of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from marketlake.llm.ragged import lengths_to_offsets, concat_ranges, run_starts

NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """A vocabulary's BPE merge rules: sorted pair keys, the rank of each key, and the output token for each rank.

    ``depth`` is the length of the longest dependency chain, where each merge consumes the previous one's output.
    """

    pair_keys: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    depth: int

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> MergeTable:
        """Build a table from ``(left, right, merged)`` token triples in rank order."""
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        producer_rank = np.full(max(map(max, merges), default=0) + 1, -1)
        np.maximum.at(producer_rank, merged, np.arange(len(merged)))
        if (
            np.maximum(producer_rank[left], producer_rank[right])
            >= np.arange(len(merged))
        ).any():
            raise ValueError(
                "a merge uses a token that a later merge makes, so equal pairs can't be merged together"
            )
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        order = np.argsort(keys, kind="stable")
        ranks = np.append(np.arange(len(merged)), NO_RANK)[order].astype(np.int32)
        depths = [0] * len(producer_rank)
        for first, second, token in merges:
            depths[token] = max(depths[token], depths[first] + 1, depths[second] + 1)
        return cls(keys[order], ranks, merged.astype(np.int32), max(depths))

    def ranks_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Binary-search the rank of the pair starting at each of ``indices``. Pairs never cross word boundaries."""
        next_idx = np.minimum(indices + 1, len(symbols) - 1)
        keys = symbols[indices].astype(np.int64) << 32 | symbols[next_idx]
        key_idx = np.searchsorted(self.pair_keys, keys)
        is_pair = (
            (self.pair_keys[key_idx] == keys)
            & (word_ids[indices] == word_ids[next_idx])
            & (indices < next_idx)
        )
        return np.where(is_pair, self.ranks[key_idx], NO_RANK)

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges to a flat array of symbols. ``word_ids`` maps each symbol to its word and must be ascending.

        Each iteration merges all occurrences of each word's lowest-ranked pair and recomputes ranks only for
        adjacent pairs. It yields the final symbols and word ids of the words with no merges left, then removes
        those words from the array.

        Pairs too far from any lower-ranked pair to be affected by it are merged in the same iteration. This does
        not change the result, and avoids one pass per distinct rank in very long words.
        """
        symbols = symbols.copy()
        ranks = self.ranks_at(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            min_ranks = self._lowest_nearby(ranks, word_ids)
            active = min_ranks != NO_RANK
            yield symbols[~active], word_ids[~active]

            pairs = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks)), ranks
            )
            symbols[pairs] = self.made[ranks[pairs]]
            active[pairs + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[pairs] = changed[pairs - 1] = True
            keep = np.flatnonzero(active)
            symbols = symbols[keep]
            word_ids = word_ids[keep]
            ranks = ranks[keep]
            stale = np.flatnonzero(changed[keep])
            ranks[stale] = self.ranks_at(symbols, word_ids, stale)

    def _lowest_nearby(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the minimum rank over each position's block and the adjacent blocks of the same word.

        Only fully merged words get ``NO_RANK``. A pair can lose a symbol only to an earlier merge, whose other token
        either exists already or comes from a merge chain starting at an existing pair at most ``depth`` positions away.
        """
        word_starts = run_starts(word_ids)
        width = self.depth + 1
        n_blocks = -(-np.diff(word_starts, append=len(word_ids)) // width)
        block_ids = concat_ranges(np.zeros_like(n_blocks), n_blocks)
        starts = np.repeat(word_starts, n_blocks) + block_ids * width
        non_first = np.flatnonzero(block_ids)
        block_min = np.minimum.reduceat(ranks, starts)
        has_merges = (
            np.minimum.reduceat(block_min, lengths_to_offsets(n_blocks)[:-1]) != NO_RANK
        )
        min_ranks = np.minimum(
            block_min, np.repeat(NO_RANK - has_merges.astype(np.int32), n_blocks)
        )
        min_ranks[non_first] = np.minimum(
            min_ranks[non_first], block_min[non_first - 1]
        )
        min_ranks[non_first - 1] = np.minimum(
            min_ranks[non_first - 1], block_min[non_first]
        )
        return np.repeat(min_ranks, np.diff(starts, append=len(word_ids)))


def _drop_overlapping_pairs(pairs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair from the left in runs like ``aaaa``. Skip a run if its leftmost pair is deferred."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
    )
    return pairs[
        ((pairs - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[pairs])
    ]
