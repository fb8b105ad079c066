"""Helpers for ragged arrays stored in a flat numpy array: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import numpy as np


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])
    )


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer."""
    # Constants from the SplitMix64 finalizer.
    hashes = values.astype(np.uint64)
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def occurrence_numbers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each 64-bit hash within its segment."""
    keys = hashes + np.repeat(hash64(np.arange(len(offsets) - 1)), np.diff(offsets))
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    prior_counts = np.empty(len(keys), np.int64)
    prior_counts[order] = np.arange(len(keys)) - np.repeat(
        starts, np.diff(starts, append=len(keys))
    )
    return prior_counts
