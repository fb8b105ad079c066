"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library, and cutting texts into their words."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from marketlake.llm.merging import MergeTable
from marketlake.llm.ragged import lengths_to_offsets, segment_ids

# The words of a byte-level pre-tokenizer that brings no pattern of its own.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class PreTokens:
    """The words of many texts. Each distinct word is held once, as its run of starting symbols."""

    symbols: np.ndarray
    symbol_words: np.ndarray
    distinct: int
    words: np.ndarray
    text_offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need of a tokenizer file. Its size is that of the file, whatever the size of the corpus."""

    merges: MergeTable
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special_ids: dict[str, int]
    normalisers: tuple[Callable[[str], str], ...]
    word_pattern: regex.Pattern
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer file. A relative ``path`` starts at ``$TOKENIZER_DIR`` if that is set.

        A file with a feature that would change the tokens and isn't implemented raises ``ValueError``.
        Truncation, padding and post-processors are ignored.
        """
        with open(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), encoding="utf-8"
        ) as file:
            spec = json.load(file)
        model = spec["model"]
        added = spec["added_tokens"]
        decoder = spec["decoder"]
        _require_supported(
            model["type"] == "BPE"
            and not any(map(model.get, UNSUPPORTED_MODEL_OPTIONS)),
            "model",
        )
        _require_supported(
            not any(
                token[option] for token in added for option in UNSUPPORTED_TOKEN_OPTIONS
            ),
            "added token",
        )
        _require_supported(decoder is None or decoder["type"] == "ByteLevel", "decoder")
        ids = model["vocab"]
        alphabet = _byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        _require_supported(
            all(letter in ids and letter + suffix in ids for letter in alphabet),
            "alphabet",
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        special_ids = {token["content"]: token["id"] for token in added}

        byte_of = {letter: byte for byte, letter in enumerate(alphabet)}
        spelled = {
            id_: bytes(map(byte_of.get, token)) if decoder else token.encode()
            for token, id_ in ids.items()
        }
        spelled |= {id_: token.encode() for token, id_ in special_ids.items()}
        return cls(
            merges=MergeTable.of(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            ),
            byte_ids=np.array([ids[letter] for letter in alphabet], np.int32),
            last_byte_ids=np.array(
                [ids[letter + suffix] for letter in alphabet], np.int32
            ),
            special_ids=special_ids,
            normalisers=tuple(
                map(
                    _build_normaliser,
                    _get_stage_steps(spec["normalizer"], "normalizers"),
                )
            ),
            word_pattern=regex.compile(
                _word_pattern(_get_stage_steps(spec["pre_tokenizer"], "pretokenizers"))
            ),
            spellings=pa.array(
                [spelled.get(id_) for id_ in range(max(spelled) + 1)], pa.large_binary()
            ),
            separator=b"" if decoder else b" ",
        )

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        """Cut texts into words. A special token's string is a word whose only symbol is that token."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        found: list[str] = []
        text_offsets = [0]
        for text in texts.to_pylist():
            for place, part in enumerate(special.split(text, concurrent=False)):
                found += [part] if place % 2 else self._words(part)
            text_offsets.append(len(found))

        encoded = pa.array(found, pa.large_string()).dictionary_encode()
        distinct = encoded.dictionary
        offsets = lengths_to_offsets(pc.binary_length(distinct).to_numpy())
        spelled = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        symbols = self.byte_ids[spelled]
        symbol_words = segment_ids(offsets).astype(np.int32)
        symbols[offsets[1:] - 1] = self.last_byte_ids[spelled[offsets[1:] - 1]]
        wanted = np.ones(len(symbols), bool)
        for token, id_ in self.special_ids.items():
            if (word := pc.index(distinct, token).as_py()) >= 0:
                (
                    symbols[offsets[word]],
                    wanted[offsets[word] + 1 : offsets[word + 1]],
                ) = (id_, False)
        words = encoded.indices.to_numpy()
        return PreTokens(
            symbols[wanted],
            symbol_words[wanted],
            len(distinct),
            words,
            np.array(text_offsets),
        )

    def _words(self, text: str) -> list[str]:
        for normalise in self.normalisers:
            text = normalise(text)
        return self.word_pattern.findall(text, concurrent=False)


def _require_supported(supported: bool, part: str) -> None:
    if not supported:
        raise ValueError(f"the tokenizer file has an unsupported {part}")


def _byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else the next free one from U+0100."""
    spare = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(spare))
        for byte in range(256)
    ]


def _get_stage_steps(stage: dict | None, members: str) -> list[dict]:
    return (
        []
        if stage is None
        else stage[members] if stage["type"] == "Sequence" else [stage]
    )


def _build_normaliser(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        return partial(
            regex.compile(pattern).sub,
            step["content"].replace("\\", r"\\"),
            concurrent=False,
        )
    _require_supported(step["type"] == "Lowercase", "normalizer")
    # The format lowers each character on its own, without Python's rule for a sigma at the end of a word.
    return lambda text: text.replace("Σ", "σ").lower()


def _word_pattern(steps: list[dict]) -> str:
    """The pattern whose matches are the words: the byte-level default, or a split that keeps only its matches."""
    _require_supported(
        bool(steps)
        and steps[-1]["type"] == "ByteLevel"
        and not steps[-1]["add_prefix_space"],
        "pre-tokenizer",
    )
    if len(steps) == 1 and steps[0].get("use_regex", True):
        return BYTE_LEVEL_PATTERN
    split = steps[0]
    keeps_matches = (
        split["type"] == "Split" and split["behavior"] == "Removed" and split["invert"]
    )
    _require_supported(
        len(steps) == 2 and keeps_matches and not steps[1].get("use_regex", True),
        "pre-tokenizer",
    )
    _require_supported(
        "Regex" in split["pattern"]
        and not regex.compile(split["pattern"]["Regex"]).groups,
        "pre-tokenizer",
    )
    return split["pattern"]["Regex"]
