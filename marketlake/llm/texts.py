"""Executor-side helpers for Arrow text batches: chunking by size, code point arrays, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.ragged import lengths_to_offsets, run_starts, hash64

# Memory use scales with input size, so batches are split into chunks of about this size. A single text is never split.
PIECE_BYTES = 1 << 20
TEXT_END = "\n\n"
BASIC_PLANE = [chr(code) for code in range(0xFFFF)]
# Lookup tables indexed by code point. The last entry covers all higher code points, which are treated as letters.
IS_LETTER = np.array([*map(str.isalpha, BASIC_PLANE), True])
IS_LETTER_OR_DIGIT = np.array([*map(str.isalnum, BASIC_PLANE), True])
IS_SPACE = np.array([*map(str.isspace, BASIC_PLANE), False])
HASH_BASE = 0x9E3779B97F4A7C15


def slice_by_size(sizes: pa.Array) -> Iterator[slice]:
    """Split rows with the given sizes into consecutive slices of about ``PIECE_BYTES``."""
    chunk_ids = (
        lengths_to_offsets(sizes.fill_null(0).to_numpy() + 1)[:-1] // PIECE_BYTES
    )
    return (
        slice(int(start), int(end))
        for start, end in pairwise([*run_starts(chunk_ids), len(sizes)])
    )


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in slice_by_size(pc.binary_length(batch["text"]))
        )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF. Only the text column leaves the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[chunk]) for chunk in slice_by_size(pc.binary_length(texts))
            )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the expensive call in a downstream filter.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(text)


@dataclass(frozen=True)
class Characters:
    """A batch of texts as one flat array of code points. ``TEXT_END`` follows each text, so no word spans two texts."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> Characters:
        strings = (pc.utf8_lower(texts) if lower_case else texts).to_pylist()
        codes = np.frombuffer(
            TEXT_END.join([*strings, ""]).encode("utf-32-le"), np.int32
        )
        return cls(
            codes,
            lengths_to_offsets([len(string) + len(TEXT_END) for string in strings]),
        )

    def texts(self) -> pa.Array:
        joined = self.codes.astype(np.int32).tobytes().decode("utf-32-le")
        return pa.array(
            [
                joined[start : end - len(TEXT_END)]
                for start, end in pairwise(self.offsets)
            ],
            pa.string(),
        )

    def look_up(self, table: np.ndarray) -> np.ndarray:
        """Look up each character in a table indexed by code point."""
        return table.take(self.codes, mode="clip")

    def span_hashes(self, starts: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
        """Yield hashes of the spans at ``starts`` for each length from 1 to ``max_length``, matching word hashes."""
        rolling_hashes = np.zeros(len(starts), np.uint64)
        for position in range(max_length):
            codes = self.codes.take(starts + position, mode="clip").astype(np.uint64)
            rolling_hashes += codes * np.uint64(pow(HASH_BASE, position, 1 << 64))
            yield hash64(rolling_hashes)

    def words(self, is_word_char: np.ndarray) -> Words:
        """Split the texts into words: runs of characters flagged in the ``is_word_char`` lookup table."""
        bounds = np.flatnonzero(np.diff(self.look_up(is_word_char), prepend=False))
        powers = np.full(len(self.codes), HASH_BASE, np.uint64).cumprod()
        inverse_powers = np.full(
            len(self.codes), pow(HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        prefix_hashes = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(powers * self.codes.view(np.uint32), out=prefix_hashes[1:])
        starts = bounds[::2]
        return Words(
            starts,
            bounds[1::2],
            np.searchsorted(starts, self.offsets),
            prefix_hashes,
            inverse_powers[starts],
        )


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts, with a polynomial rolling hash for hashing any word in constant time."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    running: np.ndarray
    scales: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return hash64((self.running[ends] - self.running[self.starts]) * self.scales)

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-gram at each word: its value and those of the next ``width - 1`` words in the same text."""
        remaining = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(values)
        )
        combined = values.copy()
        for shift in range(1, width):
            combined *= np.uint64(HASH_BASE)
            combined[:-shift] += values[shift:] * (remaining[:-shift] > shift)
        return hash64(combined)
