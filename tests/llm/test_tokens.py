"""Test token counting, encoding and decoding against the Hugging Face tokenizers library."""

import json
import random
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import bpe
from marketlake.llm.merging import MergeTable
from marketlake.llm.token_counts import count_tokens, surviving_symbols
from marketlake.llm.vocabulary import Vocabulary
from tests.llm.corpus import DOCS_SCHEMA, random_text, tokenizer_path
from tests.support import assert_rows, get_physical_plan

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Synthetic fragments that tokenizers tend to get wrong.
FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endoftext",
        "</w>",
        "'s",
        "'LL",
        "it's",
        "12345",
        "½",
    ],
    *[
        " ",
        "   ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "​",
        "﻿",
    ],
    *[
        "aaaaaaa",
        "=======",
        "ΟΔΟΣ",
        "İ",
        "ẞ",
        "é",
        "Å",
        "한",
        "日本語",
        "👩‍🚀",
        "The",
        "tokenization",
    ],
]
FRAGMENT_STRATEGY = st.sampled_from(FRAGMENTS) | st.text(
    st.characters(max_codepoint=0x52F), max_size=4
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "".join(FRAGMENTS),
    "twice",
    "twice",
    random_text(0, 200_000),
    random_text(1, 2000).replace(" ", ""),
]


@cache
def both(name):
    return Vocabulary.load(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150)
@given(st.lists(st.lists(FRAGMENT_STRATEGY).map("".join)))
def test_ids_counts_and_decoded_texts_match_reference(name, texts):
    vocabulary, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = bpe.encode(vocabulary, pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert surviving_symbols(
        vocabulary, pa.array(texts, pa.string())
    ).to_pylist() == list(map(len, expected))
    assert bpe.decode(vocabulary, ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_words_match_reference_in_bounded_merge_steps(name):
    (vocabulary, reference), rng = both(name), random.Random(0)
    runs = "".join(
        rng.choice("aelos") * rng.choice([1, 1, 2, 3, 41, 200]) for _ in range(2000)
    )
    texts = [
        random_text(2, 80_000).replace(" ", ""),
        runs,
        "".join(rng.choices("=-.", [30, 3, 1], k=50_000)),
    ]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert bpe.encode(vocabulary, pa.array(texts)).to_pylist() == expected
    words = vocabulary.pre_tokenize(pa.array(texts))
    assert (
        sum(1 for _ in vocabulary.merges.merge(words.symbols, words.symbol_words)) < 100
    )


def test_vectorized_merge_matches_sequential_merge_for_random_vocabularies():
    rng = random.Random(1)
    for _ in range(300):
        merges = {}
        for _ in range(rng.randint(1, 25)):
            merges.setdefault(
                (rng.randrange(3 + len(merges)), rng.randrange(3 + len(merges))),
                3 + len(merges),
            )
        expansions = [[0], [1], [2]]
        for left, right in merges:
            expansions.append(expansions[left] + expansions[right])
        word = [
            symbol
            for _ in range(12)
            for symbol in rng.choice(expansions) * rng.choice([1, 1, 2, 9])
        ][:200]
        steps = MergeTable.of([(*pair, token) for pair, token in merges.items()]).merge(
            np.array(word, np.int32), np.zeros(len(word), np.int32)
        )
        merged = [symbol for symbols, _ in steps for symbol in symbols]
        while candidates := [
            (merges[pair], index)
            for index, pair in enumerate(pairwise(word))
            if pair in merges
        ]:
            token, index = min(candidates)
            word[index : index + 2] = [token]
        assert merged == word


def test_count_tokens_handles_edge_cases(frame):
    docs = frame(
        f"{DOCS_SCHEMA}, n_tokens string",
        *((None, text, "mine") for text in EDGE_CASE_TEXTS),
    )
    counts_df = count_tokens(docs, TOKENIZER_FILES[0], limit=1)
    lengths = [
        len(both(TOKENIZER_FILES[0])[1].encode(text or "").ids)
        for text in EDGE_CASE_TEXTS
    ]
    assert_rows(
        counts_df,
        [
            (None, text, n, len((text or "").encode()), n > 1)
            for text, n in zip(EDGE_CASE_TEXTS, lengths)
        ],
    )
    assert (
        get_physical_plan(counts_df.filter("over_limit")).count("ArrowEvalPython") == 1
    )
    assert count_tokens(frame(DOCS_SCHEMA), TOKENIZER_FILES[0]).isEmpty()


def test_byte_level_encoding_round_trips(frame):
    docs = frame(
        f"{DOCS_SCHEMA}, token_ids string",
        *((None, text, "mine") for text in EDGE_CASE_TEXTS),
    )
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(docs, TOKENIZER_FILES[0]), TOKENIZER_FILES[0]
    )
    assert_rows(
        decoded_df.select("text", "decoded"),
        [(text, text or "") for text in EDGE_CASE_TEXTS],
    )
    assert bpe.encode_documents(
        frame(DOCS_SCHEMA), TOKENIZER_FILES[1], with_decoded=True
    ).isEmpty()


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(frame):
    truncated_emoji_ids = both(TOKENIZER_FILES[0])[1].encode("🚀").ids[:1]
    ids_df = frame(
        "token_ids array<long>",
        (None,),
        ([],),
        ([-1, 64, None, 2**40],),
        (truncated_emoji_ids,),
    )
    assert_rows(
        bpe.decode_documents(ids_df, TOKENIZER_FILES[0]).select("decoded"),
        [("",), ("",), ("a",), ("�",)],
    )


def test_load_rejects_unsupported_normalizer(tmp_path):
    with open(tokenizer_path(TOKENIZER_FILES[0]), encoding="utf-8") as file:
        (tmp_path / "other.json").write_text(
            json.dumps({**json.load(file), "normalizer": {"type": "StripAccents"}})
        )
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary.load(str(tmp_path / "other.json"))
