"""Adaptive prediction by partial matching (PPM): each text is modeled from its own preceding bytes, with no training.

The code length is a language-independent measure of repetition. Looping and templated text takes far fewer bits than
prose of the same length, while random strings take more. Escapes and exclusion follow :mod:`marketlake.llm.ppm`.

Instead of traversing a trie, the counts at each position are computed directly from the preceding bytes. This allows
vectorizing over all bytes in a batch of texts, one context length at a time. Bytes not yet seen in their context
escape to the next shorter context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.columns import as_text, with_derived_columns
from marketlake.llm.ppm import (
    ALPHABET_SIZE,
    code_length_columns,
    get_escape_discount,
    pack_grams,
)
from marketlake.llm.ragged import lengths_to_offsets, segment_ids
from marketlake.llm.texts import map_text_batches


def score_adaptive_ppm(
    docs: DataFrame,
    order: int = 4,
    escape: str = "D",
    lower_case: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's code length (``bits``, ``bits_per_byte``) and log10 probability (``score``) to ``docs``.

    The end-of-text marker counts as a byte, so null or empty text takes 8 bits. Texts are never truncated.
    Rows are scored independently, so duplicates get the same score and no shuffle or broadcast is needed.
    """
    discount = get_escape_discount(order, escape)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        grams, offsets = pack_grams(texts, order, lower_case)
        arrays = [
            np.diff(offsets),
            compute_code_lengths(grams, offsets, order, discount),
        ]
        return pa.StructArray.from_arrays(arrays, ["length", "bits"])

    text_stats = map_text_batches(
        score_batch, "length long, bits double", as_text(text_column)
    )
    return with_derived_columns(
        docs,
        text_stats,
        lambda stats: code_length_columns(stats["bits"], stats["length"]),
    )


def compute_code_lengths(
    grams: np.ndarray, offsets: np.ndarray, order: int, discount: float
) -> np.ndarray:
    """Compute each text's code length in bits from the output of ``pack_grams``."""
    text_ids = segment_ids(offsets)
    bits = np.zeros(len(offsets) - 1)
    # For each byte, the index of the previous byte that was new to the context it just escaped from, or -1.
    prev_indices = np.full(len(grams), -1)
    for context_length in range(order, -1, -1):
        grams = grams & (1 << 8 * (context_length + 1)) - 1
        context_groups = _Groups.of(grams >> 8, text_ids)
        symbol_groups = _Groups.of(grams, text_ids)
        prior_counts = symbol_groups.sum_before()
        is_new = prior_counts == 0
        distinct_counts = context_groups.sum_before(is_new)
        escape_weight = distinct_counts * (1 - discount)
        total_weight = (
            context_groups.sum_before()
            - distinct_counts * discount
            + escape_weight
            - _excluded_weights(symbol_groups, prev_indices, discount)
        )
        weight = np.where(is_new, escape_weight, prior_counts - discount)
        # Escaping from a previously unseen context costs zero bits.
        inverse_probs = np.divide(
            total_weight, weight, out=np.ones(len(grams)), where=distinct_counts > 0
        )
        bits += np.bincount(text_ids, np.log2(inverse_probs), len(bits))
        grams = grams[is_new]
        text_ids = text_ids[is_new]
        prev_indices = context_groups.previous_among(is_new)
    return bits + np.bincount(
        text_ids, np.log2(ALPHABET_SIZE - distinct_counts[is_new]), len(bits)
    )


def _excluded_weights(
    symbol_groups: _Groups, prev_indices: np.ndarray, discount: float
) -> np.ndarray:
    """For each position, sum the current weights of the symbols (at most 255) excluded by its longer context."""
    size = len(prev_indices)
    sorted_keys = symbol_groups.start[symbol_groups.order] * size + symbol_groups.order
    weights = np.zeros(size)
    active_indices = np.arange(size)
    excluded_indices = prev_indices
    while (has_more := excluded_indices >= 0).any():
        active_indices = active_indices[has_more]
        excluded_indices = excluded_indices[has_more]
        group_starts = symbol_groups.start[excluded_indices]
        weights[active_indices] += (
            np.searchsorted(sorted_keys, group_starts * size + active_indices)
            - group_starts
            - discount
        )
        excluded_indices = prev_indices[excluded_indices]
    return weights


@dataclass(frozen=True)
class _Groups:
    """Positions grouped by key within each text.

    ``order`` is the stable argsort of the keys, and ``start`` maps each position to its group's offset in ``order``.
    """

    order: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, text_ids: np.ndarray) -> _Groups:
        order = np.argsort(keys, kind="stable")
        start = np.empty(len(keys), np.int64)
        is_group_start = (np.diff(keys[order], prepend=-1) != 0) | (
            np.diff(text_ids[order], prepend=-1) != 0
        )
        start[order] = np.maximum.accumulate(np.arange(len(keys)) * is_group_start)
        return cls(order, start)

    def sum_before(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Count the earlier positions in each position's group, restricted to ``mask`` if given."""
        prefix_sums = (
            np.arange(len(self.order))
            if mask is None
            else lengths_to_offsets(mask[self.order])[:-1]
        )
        sums_by_position = np.empty_like(prefix_sums)
        sums_by_position[self.order] = prefix_sums
        return sums_by_position - prefix_sums[self.start]

    def previous_among(self, mask: np.ndarray) -> np.ndarray:
        """For each position selected by ``mask``, return the previous selected position in its group, or -1.

        All indices are relative to the filtered array.
        """
        selected = self.order[mask[self.order]]
        filtered_indices = (np.cumsum(mask) - 1)[selected]
        prev_indices = np.full(len(selected), -1)
        prev_indices[filtered_indices[1:]] = np.where(
            np.diff(self.start[selected]) == 0, filtered_indices[:-1], -1
        )
        return prev_indices
