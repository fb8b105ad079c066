"""Count BPE tokens per document without materializing lists of token ids."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_text, with_derived_columns
from marketlake.llm.ragged import segment_sums
from marketlake.llm.texts import map_text_batches
from marketlake.llm.vocabulary import Vocabulary


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to ``docs``.

    Counts match the ``tokenizers`` library for the same file, with no tokens added and no truncation.
    A special token's string inside a text counts as one token. Null or empty texts have zero bytes and tokens.
    Rows are counted independently, including duplicates, and no shuffle is needed.
    """
    text = as_text(text_column)
    count_batch = partial(surviving_symbols, Vocabulary.load(tokenizer_path))

    def build_columns(n_tokens: Column) -> dict[str, Column]:
        return {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
        }

    return with_derived_columns(
        docs, map_text_batches(count_batch, "long", text), build_columns
    )


def surviving_symbols(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Apply BPE merges to all distinct pre-tokens of ``texts`` at once, and return the token count of each text."""
    pre_tokens = vocabulary.pre_tokenize(texts)
    tokens_per_word = np.zeros(pre_tokens.distinct, np.int64)
    for _, word_ids in vocabulary.merges.merge(
        pre_tokens.symbols, pre_tokens.symbol_words
    ):
        np.add.at(tokens_per_word, word_ids, 1)
    return pa.array(
        segment_sums(tokens_per_word[pre_tokens.words], pre_tokens.text_offsets)
    )
