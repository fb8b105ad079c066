"""Score texts with a prediction by partial matching (PPM) model trained on a corpus (Cleary and Witten, 1984).

Each byte is encoded in the longest context in which it was observed, after an escape from every longer context.
Bytes ruled out by a longer context are excluded from the shorter ones. Following Moffat (1990), a shorter context
counts a byte only if it was new to the longer one (update exclusion), and exclusion does not reduce its escape weight.

The context trie is stored as a table. Any byte observed after a context is also observed after its parent, the
context without its oldest byte. Exclusion in the parent therefore depends only on the context being escaped from,
and is included in the cost of that escape. A byte's code length is then a sum over a few rows of the table.

A gram (a context plus its next byte) is packed into a long: a leading 1 bit, then the bytes from oldest to newest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.columns import sort_merge_join
from marketlake.llm.ragged import lengths_to_offsets
from marketlake.llm.tallies import (
    complete_partial_sums,
    count_keys,
    explode_unmatched_keys,
    most_frequent,
    compute_partial_sums,
)
from marketlake.operators.unions import union_all
from marketlake.session import freeze, create_small_df

# This byte never occurs in UTF-8. It pads the context before a text and is encoded once as the end-of-text marker.
BOUNDARY = 0xFF
ALPHABET_SIZE = 256
MAX_ORDER = 6
# Discount subtracted from each observed byte's count: 0 for escape method C, 0.5 for method D (Howard, 1993).
DISCOUNTS = {"C": 0.0, "D": 0.5}
MAX_BROADCAST_GRAMS = 1 << 20


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model. Both tables have a ``key`` and a code length in ``bits``.

    ``symbols`` has one row per gram at each ``depth`` up to ``order``, with its count ``n``.
    ``escapes`` has one row per context.
    """

    order: int
    lower_case: bool
    symbols: DataFrame
    escapes: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory for use in other sessions. A partially written model can't be loaded."""
        self.symbols.write.parquet(f"{path}/symbols")
        self.escapes.write.parquet(f"{path}/escapes")
        spark = self.symbols.sparkSession
        settings = [(self.order, self.lower_case)]
        create_small_df(spark, settings, "order int, lower_case boolean").write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PpmModel:
        """Load a model written by :meth:`save`. Its tables are read lazily from ``path``, not copied."""
        settings, *tables = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("settings", "symbols", "escapes")
        )
        return cls(*settings.first(), *tables)


def train_ppm(
    docs: DataFrame,
    order: int = 4,
    escape_method: str = "D",
    lower_case: bool = True,
    text_column: str = "text",
) -> PpmModel:
    """Train a PPM model on all contexts of up to ``order`` bytes. Nothing is pruned, so it grows with the corpus.

    ``lower_case`` lowercases ASCII letters in both training and scoring. A null or empty text contributes only an
    end-of-text marker. Duplicate rows are counted each time, and row order doesn't matter. With an empty corpus,
    every byte costs 8 bits.
    """
    discount = get_escape_discount(order, escape_method)

    def count_grams(texts: pa.Array) -> pa.Table:
        grams, counts = np.unique(
            pack_grams(texts, order, lower_case)[0], return_counts=True
        )
        return pa.table({"key": grams, "n": counts})

    levels = [freeze(count_keys(docs, text_column, count_grams, "long"), "grams")]
    for length in range(order, 0, -1):
        levels.append(
            levels[-1]
            .groupBy(_gram_suffix("key", length).alias("key"))
            .agg(F.count("*").alias("n"))
        )
    grams = union_all(
        [level.withColumn("depth", F.lit(order - i)) for i, level in enumerate(levels)]
    )

    # A context has at most 256 next bytes and a gram at most 256 extensions, so there are no hot keys below.
    context_window = Window.partitionBy("context")
    weight = F.col("n") - discount
    escape_weight = F.count("*").over(context_window) * (1 - discount)
    weight_columns = {
        "weight": weight,
        "escape": escape_weight,
        "total": F.sum(weight).over(context_window) + escape_weight,
    }
    weighted_grams = grams.withColumn("context", F.shiftright("key", 8)).withColumns(
        weight_columns
    )
    symbols = freeze(
        weighted_grams.withColumn("bits", F.log2(F.col("total") / F.col("weight"))),
        "symbols",
    )
    escapes = freeze(_compute_escape_costs(symbols), "escapes")
    return PpmModel(
        order, lower_case, symbols.select("key", "depth", "n", "bits"), escapes
    )


def score_ppm(
    docs: DataFrame,
    model: PpmModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    shared_grams: int = MAX_BROADCAST_GRAMS,
) -> DataFrame:
    """Return each row's id, code length (``bits`` and ``bits_per_byte``) and log10 probability (``score``).

    The end-of-text marker counts as one byte. At most ``shared_grams`` code lengths are broadcast, at 16 bytes each,
    and the rest are looked up with a join. This limit doesn't affect the result. The texts are never shuffled.

    Texts are never truncated, and null is treated as empty. Each row is scored independently, regardless of its id.
    """
    order, lower_case = model.order, model.lower_case
    top_grams = (
        most_frequent(model.symbols.filter(F.col("depth") == order), shared_grams)
        .select("key", "bits")
        .toArrow()
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _VectorizedHashTable.of(*(column.to_numpy() for column in top_grams.columns))
    )

    def sum_code_lengths(texts: pa.Array) -> pa.StructArray:
        grams, offsets = pack_grams(texts, order, lower_case)
        bits, unmatched_indices = broadcast_lookup.value.find(grams)
        unmatched_grams = pa.ListArray.from_arrays(
            np.searchsorted(unmatched_indices, offsets), grams[unmatched_indices]
        )
        fields = [
            np.diff(offsets),
            np.add.reduceat(bits, offsets[:-1]),
            unmatched_grams,
        ]
        return pa.StructArray.from_arrays(fields, ["length", "bits", "rest"])

    partial_sums = compute_partial_sums(
        docs,
        id_column,
        text_column,
        sum_code_lengths,
        "length long, bits double, rest array<long>",
    )
    code_lengths = _compute_code_lengths(
        explode_unmatched_keys(partial_sums).select("key").distinct(), model
    )
    totals = complete_partial_sums(partial_sums, code_lengths, {"bits": F.col("bits")})
    scores = code_length_columns(F.col("bits"), F.col("length"))
    return totals.select(
        F.col("id").alias(id_column),
        *(value.alias(name) for name, value in scores.items()),
    )


def get_escape_discount(order: int, escape_method: str) -> float:
    """Return the discount for an escape method. Raises ``ValueError`` if the order or method is unsupported."""
    if not 0 <= order <= MAX_ORDER or escape_method not in DISCOUNTS:
        raise ValueError(
            f"order must lie between 0 and {MAX_ORDER}, and escape be one of {list(DISCOUNTS)}"
        )
    return DISCOUNTS[escape_method]


def code_length_columns(bits: Column, num_bytes: Column) -> dict[str, Column]:
    """Build the output score columns from a text's code length in bits and its length in bytes."""
    return {
        "bits": bits,
        "bits_per_byte": bits / num_bytes,
        "score": bits * -math.log10(2),
    }


def pack_grams(
    texts: pa.Array, order: int, lower_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed full-order gram for each byte and end-of-text marker, and the offsets of each text's grams."""
    encoded = (pc.ascii_lower(texts) if lower_case else texts).cast(pa.binary())
    padded = pc.binary_join_element_wise(
        bytes([BOUNDARY] * order), encoded, bytes([BOUNDARY]), b""
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    stream = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    # Each gram occupies the high bytes of the big-endian long that starts at the same offset.
    longs = np.ndarray(
        len(stream), ">u8", np.append(stream, np.zeros(8, np.uint8)), strides=1
    )
    is_valid_start = np.ones(len(stream), bool)
    is_valid_start[offsets[1:, None] - np.arange(1, order + 1)] = False
    grams = longs.astype(np.uint64)[is_valid_start]
    grams >>= 8 * (7 - order)
    grams |= 1 << 8 * (order + 1)
    return grams.view(np.int64), offsets - order * np.arange(len(offsets))


def _gram_suffix(key_column: str, length: int | str) -> Column:
    """Return the last ``length`` bytes of a packed gram, in the same packed format."""
    leading_bit = F.expr(f"shiftleft(1L, 8 * ({length}))")
    return F.col(key_column) % leading_bit + leading_bit


def _compute_escape_costs(symbols: DataFrame) -> DataFrame:
    """Compute each context's escape cost, minus the bits saved by excluding its bytes from the parent context.

    The parent of the empty context assigns a weight of 1 to every byte.
    """
    parents = symbols.selectExpr(
        "key AS shorter", "weight AS parent_weight", "total AS parent_total"
    )
    with_parents = sort_merge_join(
        symbols.withColumn("shorter", _gram_suffix("key", "depth")),
        parents,
        "shorter",
        "left",
    )
    with_parents = with_parents.fillna(
        {"parent_weight": 1, "parent_total": ALPHABET_SIZE}
    )
    remaining_mass = (F.max("parent_total") - F.sum("parent_weight")) / F.max(
        "parent_total"
    )
    bits = F.log2(F.max("total") / F.max("escape") * remaining_mass)
    return with_parents.groupBy(F.col("context").alias("key")).agg(bits.alias("bits"))


def _compute_code_lengths(grams: DataFrame, model: PpmModel) -> DataFrame:
    """Compute the code length in ``bits`` of each full-order gram.

    This is the cost of escaping to the longest context in which the byte was observed, plus the byte's cost there.
    """
    suffixes = grams.select(
        F.col("key").alias("gram"),
        F.explode(F.lit(list(range(model.order + 1)))).alias("depth"),
    )
    suffixes = suffixes.withColumn("key", _gram_suffix("gram", "depth + 1"))
    matches_by_gram = sort_merge_join(
        suffixes, model.symbols.select("key", "bits"), "key", "left"
    ).groupBy("gram")
    matched_depth = F.when(F.col("bits").isNotNull(), F.col("depth"))
    longest_matches = matches_by_gram.agg(
        F.max(matched_depth).alias("depth"),
        F.max_by("bits", matched_depth).alias("bits"),
    )
    longest_matches = freeze(
        longest_matches.fillna({"depth": -1, "bits": math.log2(ALPHABET_SIZE)}),
        "longest_matches",
    )

    escape_depth = F.explode(F.sequence(F.col("depth") + 1, F.lit(model.order))).alias(
        "depth"
    )
    escapes = longest_matches.filter(F.col("depth") < model.order).select(
        "gram", escape_depth
    )
    escapes = sort_merge_join(
        escapes.withColumn("key", F.shiftright(_gram_suffix("gram", "depth + 1"), 8)),
        model.escapes,
        "key",
    )
    costs = longest_matches.select("gram", "bits").union(escapes.select("gram", "bits"))
    return costs.groupBy(F.col("gram").alias("key")).agg(F.sum("bits").alias("bits"))


@dataclass(frozen=True)
class _VectorizedHashTable:
    """Hash table with vectorized lookups. Entries are sorted by slot, and ``starts`` holds each slot's offset."""

    keys: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> _VectorizedHashTable:
        num_slots = 2 << len(keys).bit_length()
        slots = _hash_to_slots(keys, num_slots)
        sort_indices = np.argsort(slots)
        starts = lengths_to_offsets(np.bincount(slots, minlength=num_slots)).astype(
            np.int32
        )
        return cls(
            np.append(keys[sort_indices], 0),
            np.append(values[sort_indices], 0.0),
            starts,
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each key (0 if missing) and the indices of the missing keys."""
        slots = _hash_to_slots(keys, len(self.starts) - 1)
        entry_indices = self.starts.take(slots).astype(np.intp)
        pending = np.flatnonzero(self.keys.take(entry_indices) != keys)
        sentinel_index = len(self.keys) - 1
        while len(pending):
            next_indices = entry_indices[pending] + 1
            is_exhausted = next_indices >= self.starts[slots[pending] + 1]
            entry_indices[pending] = next_indices = np.where(
                is_exhausted, sentinel_index, next_indices
            )
            pending = pending[
                ~is_exhausted & (self.keys[next_indices] != keys[pending])
            ]
        return self.values.take(entry_indices), np.flatnonzero(
            entry_indices == sentinel_index
        )


def _hash_to_slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    """Map keys to slots using 64-bit Fibonacci (golden ratio) hashing. ``num_slots`` must be a power of two."""
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        >> 65 - num_slots.bit_length()
    ).view(np.int64)
