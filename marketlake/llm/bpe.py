"""Encode documents as BPE token IDs and decode token IDs to text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_text, with_derived_columns
from marketlake.llm.ragged import lengths_to_offsets, concat_ranges, segment_sums
from marketlake.llm.texts import map_text_batches, slice_by_size
from marketlake.llm.vocabulary import Vocabulary


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize ``docs``, adding ``token_ids``, ``n_tokens`` and, if ``with_decoded`` is set, the ``decoded`` text.

    The IDs match the ``tokenizers`` library's output for the same file, with no extra tokens or truncation.
    Special token strings in the text are encoded as those tokens. Null or empty text produces no IDs.
    Every row is encoded independently, including duplicates, and no shuffle is needed.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    fields = {
        "token_ids": "array<int>",
        **({"decoded": "string"} if with_decoded else {}),
    }

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = encode(vocabulary, texts)
        return pa.StructArray.from_arrays(
            [ids, decode(vocabulary, ids)] if with_decoded else [ids], list(fields)
        )

    def build_output_columns(encoded: Column) -> dict[str, Column]:
        return {
            **{name: encoded[name] for name in fields},
            "n_tokens": F.size(encoded["token_ids"]).cast("long"),
        }

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return with_derived_columns(
        docs,
        map_text_batches(encode_batch, schema, as_text(text_column)),
        build_output_columns,
    )


def decode_documents(
    docs: DataFrame, tokenizer_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token IDs into a ``decoded`` column, keeping special tokens.

    A null list decodes to an empty string. Null and unknown IDs are skipped. If the tokenizer file has no decoder,
    the raw token strings are joined with spaces. Otherwise, invalid UTF-8 bytes become replacement characters.
    """
    vocabulary = Vocabulary.load(tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                decode(vocabulary, ids[batch_slice])
                for batch_slice in slice_by_size(pc.list_value_length(ids))
            )

    return docs.withColumn(
        "decoded",
        F.arrow_udf(decode_batches, "string")(F.col(ids_column).cast("array<long>")),
    )


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode each text as token IDs, applying BPE merges once per distinct word and reusing the result."""
    pre_tokens = vocabulary.pre_tokenize(texts)
    empty = np.empty(0, np.int32)
    merged_chunks = [
        (empty, empty),
        *vocabulary.merges.merge(pre_tokens.symbols, pre_tokens.symbol_words),
    ]
    symbols, word_ids = map(np.concatenate, zip(*merged_chunks))
    tokens_per_word = np.bincount(word_ids, minlength=pre_tokens.distinct)
    lengths = tokens_per_word[pre_tokens.words]
    ids = symbols[np.argsort(word_ids, kind="stable")][
        concat_ranges(lengths_to_offsets(tokens_per_word)[pre_tokens.words], lengths)
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(segment_sums(lengths, pre_tokens.text_offsets)), ids
    )


def decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode each list of token IDs to a string."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    token_bytes = vocabulary.spellings.take(
        pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
        )
    )
    in_vocabulary = token_bytes.is_valid().to_numpy(zero_copy_only=False)
    lengths = segment_sums(
        in_vocabulary,
        lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
    )
    tokens = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), token_bytes.drop_null()
    )
    joined = pc.binary_join(tokens, pa.scalar(vocabulary.separator, pa.large_binary()))
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
