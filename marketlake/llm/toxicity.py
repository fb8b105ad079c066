"""Train and apply a toxicity classifier on deobfuscated text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_text, with_derived_columns
from marketlake.llm.deobfuscation import (
    CharacterModel,
    DeobfuscatedTexts,
    deobfuscate_texts,
    train_character_model,
)
from marketlake.llm.ordinal import (
    SparseFeatures,
    OrdinalModel,
    fit_on_sample,
    sample_labelled_documents,
)
from marketlake.llm.ragged import occurrence_numbers, segment_ids
from marketlake.llm.texts import (
    IS_LETTER_OR_DIGIT,
    Characters,
    map_text_batches,
    split_text_batches,
)
from marketlake.session import freeze

# A term is a whole word or a prefix of one, so rare word forms can share a stem's statistics.
STEM_LENGTHS = (3, 4, 5, 6, 7)
MIN_TOXIC_TEXTS = 2
# Terms are hashed to this many bits, which bounds the lexicon size.
TERM_BITS = 24
FILTER_BITS = 20
# Minimum log-likelihood ratio for a term's association with toxicity to be significant at the 1% level.
MIN_EVIDENCE = 3.32
# Spaced-out letters are searched only for words of these lengths that are significant at the 1e-6 level.
EMBEDDED_TERM_LENGTHS = range(4, 21)
STRONG_EVIDENCE = 12.0


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the terms associated with toxic texts, and the strength of each association.

    ``sure`` holds the sorted 64-bit hashes of the words and stems whose terms reach ``STRONG_EVIDENCE``.
    """

    terms: np.ndarray
    strengths: np.ndarray
    sure: np.ndarray

    def set_apart(self, texts: DeobfuscatedTexts) -> Characters:
        """Insert spaces around each strong-evidence word found between candidate word boundaries (``seams``).

        Letters separated by single spaces lose their word boundaries, and a character model often can't recover them.
        Many spans are tested, so full 64-bit hashes are needed to avoid false matches from collisions.
        """
        if not len(texts.seams) or not len(self.sure):
            return texts
        starts, ends = (
            np.union1d(texts.seams, texts.seams + shift) for shift in (-1, 1)
        )
        boundaries = []
        for length, hashes in enumerate(
            texts.span_hashes(starts, EMBEDDED_TERM_LENGTHS[-1]), 1
        ):
            if length in EMBEDDED_TERM_LENGTHS:
                match_ends = (
                    starts[
                        self.sure.take(np.searchsorted(self.sure, ~hashes), mode="clip")
                        == ~hashes
                    ]
                    + length
                )
                match_ends = match_ends[
                    ends.take(np.searchsorted(ends, match_ends), mode="clip")
                    == match_ends
                ]
                boundaries += [match_ends - length, match_ends]
        split_points = np.unique(np.concatenate(boundaries))
        offsets = texts.offsets + np.searchsorted(split_points, texts.offsets)
        return Characters(np.insert(texts.codes, split_points, ord(" ")), offsets)

    def features(self, texts: Characters) -> SparseFeatures:
        """Return sqrt(term count) * strength, not length-normalised so that a long text doesn't dilute toxic terms."""
        prefilter = np.zeros(1 << FILTER_BITS, bool)
        prefilter[self.terms >> TERM_BITS - FILTER_BITS] = True
        rows, columns = [], []
        for text_ids, keys in _hash_words_and_stems(texts):
            terms = keys >> 64 - TERM_BITS
            candidates = np.flatnonzero(
                prefilter[(terms >> TERM_BITS - FILTER_BITS).view(np.int64)]
            )
            term_indices = np.searchsorted(self.terms, terms[candidates]).clip(
                max=len(self.terms) - 1
            )
            in_lexicon = self.terms[term_indices] == terms[candidates]
            rows.append(text_ids[candidates[in_lexicon]])
            columns.append(term_indices[in_lexicon])
        counts = SparseFeatures.counted(
            len(texts.offsets) - 1, np.concatenate(rows), np.concatenate(columns)
        )
        return replace(
            counts, values=np.sqrt(counts.values) * self.strengths[counts.columns]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, a lexicon, and a logistic regression over the lexicon's terms."""

    characters: CharacterModel
    lexicon: Lexicon
    regression: OrdinalModel

    def score(self, texts: pa.Array) -> pa.Array:
        features = self.lexicon.features(
            self.lexicon.set_apart(self.characters.restore(texts))
        )
        return pa.array(self.regression.tail_probabilities(features).ravel())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train the character model on all of ``docs``, and the lexicon and regression on binary (0 or 1) ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. Their terms are counted on the executors, and every
    term significantly associated with toxicity is used. Labels with a null id, a null value or no matching document
    are ignored. If an id has several labels the lowest is used, and identical texts are deduplicated. With no labels,
    every text scores 0.5.
    """
    char_model = train_character_model(docs, text_column)
    sample_df = sample_labelled_documents(
        docs, labels, F.col(label_column), max_examples, id_column, text_column
    )
    deobfuscated_df = deobfuscate_texts(sample_df, char_model).select(
        "grade", F.col("restored").alias("text")
    )
    examples_df = freeze(deobfuscated_df.distinct(), "examples")
    lexicon = _build_lexicon(examples_df)
    regression = fit_on_sample(
        examples_df,
        lambda texts: lexicon.features(Characters.of(texts)),
        len(lexicon.terms),
        2,
        penalty,
    )
    return ToxicityModel(char_model, lexicon, regression)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of being toxic) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the row's full text. A null or empty text scores the same as any text with no
    lexicon terms. Rows are scored independently, including duplicates, and no shuffle is needed.
    """

    def build_columns(score: Column) -> dict[str, Column]:
        return {"score": score, "predicted": (score >= threshold).cast("int")}

    return with_derived_columns(
        docs,
        map_text_batches(model.score, "double", as_text(text_column)),
        build_columns,
    )


def _hash_words_and_stems(texts: Characters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for whole words (bit-inverted), then for stems. A hash's top bits are its term."""
    words = texts.words(IS_LETTER_OR_DIGIT)
    text_ids = segment_ids(words.offsets)
    lengths = words.ends - words.starts
    yield text_ids, ~words.hashes()
    for length in STEM_LENGTHS:
        long_enough = np.flatnonzero(lengths >= length)
        yield text_ids[long_enough], words.hashes(length)[long_enough]


def _build_lexicon(examples_df: DataFrame) -> Lexicon:
    """Select the terms whose toxic rate significantly exceeds the base rate, using a likelihood-ratio test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            grades = chunk["grade"].to_numpy()
            for text_ids, keys in _hash_words_and_stems(Characters.of(chunk["text"])):
                terms = keys >> 64 - TERM_BITS
                is_first = (
                    occurrence_numbers(
                        terms, np.searchsorted(text_ids, np.arange(len(chunk) + 1))
                    )
                    == 0
                )
                unique_keys, key_indices, doc_freqs = np.unique(
                    keys[is_first], return_inverse=True, return_counts=True
                )
                toxic_counts = np.bincount(
                    key_indices, grades[text_ids[is_first]], len(unique_keys)
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "key": unique_keys.view(np.int64),
                        "texts": doc_freqs,
                        "toxic": toxic_counts,
                    }
                )

    total, toxic_total = examples_df.agg(
        F.count("*"), F.count_if(F.col("grade") == 1)
    ).first()
    base_rate = (toxic_total + 1) / (total + 2)
    partial_df = examples_df.mapInArrow(
        count_doc_frequencies, "key long, texts long, toxic long"
    )
    totals = F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    by_term = (
        partial_df.groupBy("key")
        .agg(*totals)
        .groupBy(F.shiftrightunsigned("key", 64 - TERM_BITS).alias("term"))
    )
    counts_df = by_term.agg(
        *totals, F.max(F.struct("toxic", "key"))["key"].alias("key")
    )
    n_toxic, n_texts = F.col("toxic"), F.col("texts")
    toxic_rate = (n_toxic + base_rate) / (n_texts + 1)
    evidence = n_toxic * F.log(toxic_rate / base_rate) + (n_texts - n_toxic) * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    log_odds_ratio = F.log(toxic_rate / (1 - toxic_rate)) - float(
        np.log(base_rate / (1 - base_rate))
    )
    terms_df = counts_df.filter(
        (n_toxic >= MIN_TOXIC_TEXTS)
        & (toxic_rate > base_rate)
        & (evidence >= MIN_EVIDENCE)
    )
    term_stats = terms_df.select(
        "key", log_odds_ratio.alias("strength"), evidence.alias("evidence")
    ).toArrow()
    keys = term_stats["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    strong_keys = np.sort(keys[term_stats["evidence"].to_numpy() >= STRONG_EVIDENCE])
    return Lexicon(
        keys[order] >> 64 - TERM_BITS,
        term_stats["strength"].to_numpy()[order],
        strong_keys,
    )
