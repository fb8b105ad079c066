"""Banded alignment of two sequences, allowing only insertions and deletions."""

from __future__ import annotations

import numpy as np

STRIP_ROWS = 128
FIRST_SLACK = 64


def has_common_subsequence(
    first: np.ndarray, second: np.ndarray, min_length: int
) -> bool:
    """Check whether the sequences have a common subsequence of at least ``min_length`` symbols.

    Near-duplicates align close to the diagonal, so a narrow band is tried first. The widest band
    covers every alignment with that many matches, so the result is exact.
    """
    shorter, longer = sorted((first, second), key=len)
    max_slack = len(shorter) - min_length
    slack = FIRST_SLACK
    if max_slack < 0:
        return False
    while count_banded_matches(shorter, longer, min(slack, max_slack)) < min_length:
        if slack >= max_slack:
            return False
        slack *= 8
    return True


def count_banded_matches(shorter: np.ndarray, longer: np.ndarray, slack: int) -> int:
    """Count the matches in the best alignment within a band extending at least ``slack`` beyond both end diagonals.

    Uses bit-parallel LCS (Hyyrö, 2004): each row of the dynamic programming table is one integer, with a bit
    set for each column where the match count increases. The band advances after each strip of rows.
    """
    right_margin = len(longer) - len(shorter) + slack
    increment_bits = matches_before_band = band_start = 0
    for strip_start in range(0, len(shorter), STRIP_ROWS):
        rows = shorter[strip_start : strip_start + STRIP_ROWS]
        shift = max(0, strip_start - slack) - band_start
        matches_before_band += (increment_bits & ((1 << shift) - 1)).bit_count()
        band_start += shift
        band = longer[band_start : strip_start + len(rows) + right_margin]
        band_mask = (1 << len(band)) - 1
        no_increment_bits = band_mask & ~(increment_bits >> shift)
        for match_mask in np.packbits(rows[:, None] == band, axis=1, bitorder="little"):
            match_bits = no_increment_bits & int.from_bytes(
                match_mask.tobytes(), "little"
            )
            no_increment_bits = (
                (no_increment_bits + match_bits) | (no_increment_bits - match_bits)
            ) & band_mask
        increment_bits = band_mask & ~no_increment_bits
    return matches_before_band + increment_bits.bit_count()
