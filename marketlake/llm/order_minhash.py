"""Order MinHash (Marçais et al., 2019) over word shingles, with exact verification of candidate pairs."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from marketlake.llm.alignment import has_common_subsequence
from marketlake.llm.ragged import (
    occurrence_numbers,
    lengths_to_offsets,
    concat_ranges,
    hash64,
)
from marketlake.llm.texts import IS_LETTER_OR_DIGIT, Characters

SKETCH_SCHEMA = "fingerprint binary, shingles long, sketches array<long>"
# A shingle's position is packed into the low bits of its permutation rank, so one min reduction returns both.
POSITION_MASK = np.uint64((1 << 28) - 1)
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts in text order, both raw and labelled with their occurrence number."""

    values: np.ndarray
    labelled: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> slice:
        return slice(self.offsets[text_idx], self.offsets[text_idx + 1])


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detector with a configurable similarity threshold and sketch parameters.

    Words are lowercased runs of letters and digits. Two texts are near duplicates if the edit similarity
    of their shingle sequences, ``2 * aligned shingles / total shingles in both``, is at least ``similarity``.
    A text with fewer than ``shingle_words`` words produces a single shingle.

    Each of the ``sketches`` contains the ``sampled`` lowest-ranked shingles under its own permutation, in text order.
    A sampled shingle is reassigned a higher rank so that short and long texts have the same collision probability.
    With the defaults, the false negative rate (no shared sketch) is about 2 in 10,000 for a pair at the threshold
    and about 1 in 100 million at a similarity of 0.9.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 24
    sampled: int = 3
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.sketches, self.sampled) < 1
        ):
            raise ValueError(
                "similarity must lie in (0, 1], and all counts must be positive"
            )

    @property
    def least_shared(self) -> float:
        """The minimum fraction of its shingles that a text shares with a near duplicate of any length."""
        return self.similarity / (2 - self.similarity) - ROUNDING_TOLERANCE

    def shingle(self, texts: pa.Array) -> Shingles:
        """Compute shingle hashes, at least one per text. A text with no words gets a single hash of zero."""
        words = Characters.of(texts, lower_case=True).words(IS_LETTER_OR_DIGIT)
        windows = np.append(
            words.windows(words.hashes(), self.shingle_words), np.uint64(0)
        )
        word_counts = np.diff(words.offsets)
        counts = np.maximum(word_counts - self.shingle_words + 1, 1)
        values = windows[
            concat_ranges(
                np.where(word_counts > 0, words.offsets[:-1], len(windows) - 1), counts
            )
        ]
        offsets = lengths_to_offsets(counts)
        return Shingles(
            values,
            hash64(values + occurrence_numbers(values, offsets).view(np.uint64)),
            offsets,
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word-sequence fingerprint, shingle count and one hash per sketch."""
        shingles = self.shingle(texts)
        starts = shingles.offsets[:-1]
        counts = np.diff(shingles.offsets)
        positions = concat_ranges(np.zeros_like(starts), counts).view(np.uint64)
        permutations = hash64(
            np.arange(self.sketches) + self.seed * self.sketches + 1
        ) | np.uint64(1)
        keys = np.empty((len(texts), self.sketches), np.uint64)
        for sketch_idx, permutation in enumerate(permutations):
            ranks = shingles.labelled * permutation & ~POSITION_MASK | positions
            samples = np.empty((self.sampled, len(texts)), np.int64)
            for sample in samples:
                sample[:] = starts + (
                    np.minimum.reduceat(ranks, starts) & POSITION_MASK
                ).view(np.int64)
                ranks[sample] = _resample_higher_ranks(ranks[sample])
            sketch_hash = permutation
            for sample in np.sort(samples, axis=0):
                sketch_hash = hash64(shingles.values[sample] + sketch_hash)
            keys[:, sketch_idx] = sketch_hash
        sketches = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.sketches, keys.ravel().view(np.int64)
        )
        fingerprints = [
            hashlib.blake2b(shingles.values[start:end], digest_size=16).digest()
            for start, end in pairwise(shingles.offsets)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(fingerprints, pa.binary()), pa.array(counts), sketches],
            ["fingerprint", "shingles", "sketches"],
        )

    def merge_near_copies(
        self, texts: pa.Array, cluster_ids: np.ndarray, is_probe: np.ndarray
    ) -> np.ndarray:
        """Return a block's ``cluster_ids`` after merging each probe's cluster with those of its near duplicates.

        A pair is aligned only if its texts are in different clusters and share enough shingles, ignoring order.
        """
        shingles = self.shingle(texts)
        starts = shingles.offsets[:-1]
        sizes = np.diff(shingles.offsets)
        _, shingle_ids, doc_freq = np.unique(
            shingles.labelled, return_inverse=True, return_counts=True
        )
        pending = (
            np.add.reduceat(doc_freq[shingle_ids] > 1, starts, dtype=np.int64)
            >= sizes * self.least_shared
        )
        cluster_ids = cluster_ids.copy()
        for probe in np.flatnonzero(pending & is_probe):
            pending[probe] = False
            is_candidate = pending & (cluster_ids != cluster_ids[probe])
            if not is_candidate.any():
                continue
            in_probe = np.zeros(len(doc_freq), bool)
            in_probe[shingle_ids[shingles.of(probe)]] = True
            overlap = np.add.reduceat(in_probe[shingle_ids], starts, dtype=np.int32)
            min_overlap = np.ceil(
                self.similarity * (sizes + sizes[probe]) / 2 - ROUNDING_TOLERANCE
            ).astype(np.int64)
            for candidate in np.flatnonzero(is_candidate & (overlap >= min_overlap)):
                min_id, max_id = sorted((cluster_ids[probe], cluster_ids[candidate]))
                pair = (
                    shingles.values[shingles.of(probe)],
                    shingles.values[shingles.of(candidate)],
                )
                if min_id != max_id and has_common_subsequence(
                    *pair, int(min_overlap[candidate])
                ):
                    cluster_ids[cluster_ids == max_id] = min_id
        return cluster_ids


def _resample_higher_ranks(ranks: np.ndarray) -> np.ndarray:
    """Resample each rank uniformly from the ranks above it, which is equivalent to sampling with replacement."""
    headroom = ~ranks >> 32
    return ranks + (headroom * (hash64(ranks & ~POSITION_MASK) >> 32) & ~POSITION_MASK)
