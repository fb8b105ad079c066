"""A unigram model with add-one smoothing, used as the baseline for evaluating other language models.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended to each text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.ragged import lengths_to_offsets
from marketlake.llm.tallies import (
    complete_partial_sums,
    count_keys,
    most_frequent,
    compute_partial_sums,
)
from marketlake.session import freeze

# Words are never empty, so the empty string is a safe sentinel for the end token.
END_TOKEN = ""
MAX_BROADCAST_TOKENS = 1 << 17
MAX_BROADCAST_TOKEN_BYTES = 64


@dataclass(frozen=True)
class UnigramModel:
    """Token counts (columns ``key`` and ``n``), with the total token count and the vocabulary size."""

    counts: DataFrame
    total: int
    distinct: int


def train_unigram(docs: DataFrame, text_column: str = "text") -> UnigramModel:
    """Count the tokens in all texts, including duplicate rows. A null or empty text contributes one end token."""

    def count_batch(texts: pa.Array) -> pa.Table:
        tokens, counts = pc.value_counts(_tokenize(texts)[0]).flatten()
        return pa.table({"key": tokens, "n": counts})

    counts_df = freeze(
        count_keys(docs, text_column, count_batch, "string"), "token_counts"
    )
    return UnigramModel(
        counts_df,
        *counts_df.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first(),
    )


def score_unigram(
    docs: DataFrame,
    model: UnigramModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    shared_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``score`` (log10 probability).

    A token seen ``c`` times in training has probability ``(c + 1) / (total + distinct + 1)``. At most
    ``shared_tokens`` short tokens are broadcast and the rest are joined; the limit doesn't affect the result.

    Texts are never truncated, and nulls are treated as empty. Rows are scored independently, even with duplicate ids.
    """
    short_df = model.counts.filter(F.octet_length("key") <= MAX_BROADCAST_TOKEN_BYTES)
    lookup = docs.sparkSession.sparkContext.broadcast(
        most_frequent(short_df, shared_tokens).toArrow().combine_chunks()
    )

    def sum_batch(texts: pa.Array) -> pa.StructArray:
        tokens, text_ids = _tokenize(texts)
        counts = (
            lookup.value["n"]
            .take(pc.index_in(tokens, lookup.value["key"]))
            .fill_null(0)
            .to_numpy()
        )
        unmatched = np.flatnonzero(counts == 0)
        unmatched = unmatched[np.argsort(text_ids[unmatched], kind="stable")]
        n_tokens, n_unmatched = (
            np.bincount(ids, minlength=len(texts))
            for ids in (text_ids, text_ids[unmatched])
        )
        unmatched_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(n_unmatched), tokens.take(unmatched)
        )
        sums = [
            n_tokens,
            n_tokens - n_unmatched,
            np.bincount(text_ids, np.log10(counts + 1.0)),
            unmatched_tokens,
        ]
        return pa.StructArray.from_arrays(
            sums, ["n_tokens", "n_known", "weight", "rest"]
        )

    schema = "n_tokens long, n_known long, weight double, rest array<string>"
    partial_df = compute_partial_sums(docs, id_column, text_column, sum_batch, schema)
    sums_df = complete_partial_sums(
        partial_df,
        model.counts,
        {"n_known": F.lit(1), "weight": F.log10(F.col("n") + 1)},
    )
    score = F.col("weight") - F.col("n_tokens") * math.log10(
        model.total + model.distinct + 1
    )
    return sums_df.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", score.alias("score")
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by all end tokens, and the index of the text that each token came from."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    words = parts.flatten().filter(is_word)
    text_ids = pc.list_parent_indices(parts).filter(is_word)
    end_tokens = pa.repeat(pa.scalar(END_TOKEN, words.type), len(texts))
    return pa.concat_arrays([words, end_tokens]), np.concatenate(
        [text_ids.to_numpy(), np.arange(len(texts))]
    )
