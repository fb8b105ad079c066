"""Deobfuscation of leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

Each character has up to four candidates: itself, two letter substitutions, and deletion. A candidate costs an
obfuscation penalty plus its surprisal under a character trigram model. Viterbi decoding finds the lowest-cost text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_text
from marketlake.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    segment_sums,
)
from marketlake.llm.texts import (
    IS_LETTER,
    IS_LETTER_OR_DIGIT,
    Characters,
    map_text_batches,
    split_text_batches,
)

# Common leetspeak substitutions, and the separators inserted between letters to break up a word.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "+": "t",
    "|": "li",
}
SEPARATOR_CHARS = " .-_*/\\~\t\N{NO-BREAK SPACE}\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{WORD JOINER}"

# Penalties in nats. The model maps all punctuation to GAP and all digits to DIGIT, so keeping a leetspeak
# character as a literal adds the cost of identifying it within its class.
SUBSTITUTION_PENALTY = 0.5
LITERAL_SIGN_PENALTY = 4.0
CHAIN_WORD_BREAK_PENALTY = 3.0
SEPARATOR_WORD_BREAK_PENALTY = 12.0
SEPARATOR_IN_WORD_PENALTY = 5.0
FIRST_REPEAT_PENALTY = 3.0
LATER_REPEAT_PENALTY = 0.5
DOUBLED_LETTER_PENALTY = 6.0
# Numbers within this many characters of an obfuscated word are treated as possible leetspeak.
OBFUSCATION_RADIUS = 40

# The model's alphabet is a gap symbol, a to z, one symbol for all digits, and buckets for all other letters.
SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
GAP, DIGIT = 0, 27
TRIGRAM_SHARE = 0.9
BIGRAM_SHARE = 0.08
UNIGRAM_SHARE = 0.02
LITERAL, FIRST_LETTER, SECOND_LETTER, DROPPED = range(4)


def _build_symbol_table() -> np.ndarray:
    table = np.where(IS_LETTER_OR_DIGIT, DIGIT, GAP)
    table[IS_LETTER] = DIGIT + 1 + np.flatnonzero(IS_LETTER) % (SYMBOLS - DIGIT - 1)
    table[ord("a") : ord("z") + 1] = np.arange(1, DIGIT)
    return table.astype(np.uint8)


def _build_letter_table() -> np.ndarray:
    table = np.zeros((129, 2), np.int32)
    for leet_char, letters in LEETSPEAK.items():
        table[ord(leet_char), : len(letters)] = [*map(ord, letters)]
    return table


SYMBOL_OF = _build_symbol_table()
LETTERS_OF = _build_letter_table()
IS_SIGN = LETTERS_OF[:, 0] > 0
IS_SPACER = np.isin(np.arange(len(IS_LETTER)), [*map(ord, SEPARATOR_CHARS)])


@dataclass(frozen=True)
class DeobfuscatedTexts(Characters):
    """Deobfuscated texts. ``seams`` holds possible word starts: the positions right after a deleted single space."""

    seams: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """Character trigram model: a fixed-size table of each symbol's surprisal, in nats, given the previous two."""

    surprise: np.ndarray

    @classmethod
    def from_counts(cls, trigram_counts: np.ndarray) -> CharacterModel:
        counts = trigram_counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
        unigram = (counts.sum((0, 1)) + 1) / (counts.sum() + SYMBOLS)
        bigram = (counts.sum(0) + unigram) / (counts.sum((0, 2))[:, None] + 1)
        trigram = (counts + bigram) / (counts.sum(2, keepdims=True) + 1)
        interpolated = (
            TRIGRAM_SHARE * trigram + BIGRAM_SHARE * bigram + UNIGRAM_SHARE * unigram
        )
        return cls(-np.log(interpolated).ravel().astype(np.float32))

    def restore(self, texts: pa.Array) -> DeobfuscatedTexts:
        """Return the most likely deobfuscation of each text, in lowercase.

        Two consecutive unambiguous characters determine the model's state, so only the spans around ambiguous
        characters need decoding. Each span is decoded in full, vectorized across all spans of all texts.
        """
        characters = Characters.of(texts, lower_case=True)
        trigrams = _trigrams(characters)
        positions, penalties = self._lattice(characters, trigrams)
        literal = characters.codes[positions]
        candidates = np.column_stack(
            [literal, LETTERS_OF.take(literal, axis=0, mode="clip"), literal]
        )
        starts = run_starts(positions - np.arange(len(positions)))
        symbols = SYMBOL_OF.take(candidates, mode="clip")
        chosen = self.best_readings(
            symbols, penalties, starts, trigrams[positions[starts]] >> SYMBOL_BITS
        )

        codes = characters.codes.copy()
        dropped = positions[chosen == DROPPED]
        codes[positions] = candidates[np.arange(len(positions)), chosen]
        letter_before, letter_after = (
            IS_LETTER.take(codes[dropped + side], mode="clip") for side in (-1, 1)
        )
        word_starts = (dropped - np.arange(len(dropped)))[
            (codes[dropped] == ord(" ")) & letter_before & letter_after
        ]
        offsets = characters.offsets - np.searchsorted(dropped, characters.offsets)
        return DeobfuscatedTexts(np.delete(codes, dropped), offsets, word_starts)

    def best_readings(
        self,
        symbols: np.ndarray,
        penalties: np.ndarray,
        starts: np.ndarray,
        initial_states: np.ndarray,
    ) -> np.ndarray:
        """Viterbi-decode a batch of lattices and return each position's candidate on the lowest-cost path.

        ``symbols`` and ``penalties`` have a row per position and a column per candidate. Lattices begin at ``starts``,
        in ``initial_states``. A state is the last two symbols emitted, and only its lowest-cost path is kept.
        """
        lengths = np.diff(starts, append=len(symbols))
        lattice = np.arange(len(starts))
        state = initial_states.astype(np.int64)
        cost = np.zeros(len(starts))
        finished = np.zeros(len(starts), bool)
        backpointers = []
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero(~finished)
            path, candidate = np.nonzero(
                np.isfinite(penalties[starts[lattice[active]] + step])
            )
            path = active[path]
            lattice = lattice[path]
            is_emitted = candidate != DROPPED
            position = starts[lattice] + step
            finished = lengths[lattice] == step + 1
            trigram = state[path] << SYMBOL_BITS | symbols[position, candidate]
            cost = (
                cost[path]
                + penalties[position, candidate]
                + is_emitted * self.surprise[trigram]
            )
            state = np.where(is_emitted, trigram % SYMBOLS**2, state[path])
            state_keys = lattice * SYMBOLS**2 + state * ~finished
            order = np.lexsort((cost, state_keys))
            best = order[run_starts(state_keys[order])]
            lattice = lattice[best]
            state = state[best]
            cost = cost[best]
            finished = finished[best]
            backpointers.append(
                (path[best], position[best], candidate[best], np.flatnonzero(finished))
            )

        chosen = np.zeros(len(symbols), np.int64)
        best_paths = np.empty(0, np.int64)
        for path, position, candidate, finished_paths in reversed(backpointers):
            best_paths = np.concatenate([best_paths, finished_paths])
            chosen[position[best_paths]] = candidate[best_paths]
            best_paths = path[best_paths]
        return chosen

    def _lattice(
        self, characters: Characters, trigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ambiguous positions plus the two after each, and their candidate penalties (inf if disallowed)."""
        codes = characters.codes
        is_letter, is_leet, is_separator = (
            characters.look_up(table) for table in (IS_LETTER, IS_SIGN, IS_SPACER)
        )
        in_word = is_letter | is_leet

        # Find chains of three or more isolated characters joined by separators, as in "s p a m" or "s. p. a. m".
        isolated = np.flatnonzero(
            in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
        )
        widths = np.diff(isolated) - 1
        gap_ids = np.flatnonzero(
            np.add.reduceat(is_separator, isolated, dtype=np.int32)[:-1] == widths
        )
        gap_ids = gap_ids[_count_in_run(gap_ids, 1, np.ones(len(gap_ids))) > 1]
        gap_ids = gap_ids[
            _count_in_run(
                gap_ids,
                1,
                is_letter[isolated[gap_ids]] | is_letter[isolated[gap_ids + 1]],
            )
            > 0
        ]
        gap_pos = concat_ranges(isolated[gap_ids] + 1, widths[gap_ids])
        gap_keep_penalties, gap_drop_penalties = _gap_penalties(
            codes[gap_pos], gap_ids, widths[gap_ids]
        )
        infix_pos = np.flatnonzero(
            is_separator
            & (codes != ord(" "))
            & np.roll(in_word, 1)
            & np.roll(is_letter, -1)
        )

        # Find runs of leetspeak characters next to a letter or a chain gap. Word-final exclamation marks stay literal.
        leet_pos = np.flatnonzero(is_leet)
        adjacent = (
            is_letter[leet_pos - 1]
            | is_letter[leet_pos + 1]
            | np.isin(leet_pos - 1, gap_pos)
            | np.isin(leet_pos + 1, gap_pos)
        )
        leet_pos = leet_pos[_count_in_run(leet_pos, 1, adjacent) > 0]
        word_continues = in_word[leet_pos + 1] & (
            codes[leet_pos + 1] != ord("!")
        ) | np.isin(leet_pos + 1, gap_pos)
        leet_pos = leet_pos[(codes[leet_pos] != ord("!")) | word_continues]
        leet_pos = leet_pos[~_in_plain_number(leet_pos, characters, is_letter, in_word)]

        # Find repeated letters. A double letter is ambiguous only if the model gives it a high surprisal.
        repeats = np.flatnonzero(in_word & (codes == np.roll(codes, 1)))
        repeats = repeats[is_letter[repeats] | np.isin(repeats, leet_pos)]
        is_later_repeat = codes[repeats - 2] == codes[repeats]
        run_continues = codes[repeats + 1] == codes[repeats]
        repeat_penalties = np.select(
            [is_later_repeat, run_continues],
            [LATER_REPEAT_PENALTY, FIRST_REPEAT_PENALTY],
            DOUBLED_LETTER_PENALTY,
        )
        ambiguous = (
            is_later_repeat
            | run_continues
            | is_letter[repeats]
            & (self.surprise[trigrams[repeats]] > DOUBLED_LETTER_PENALTY)
        )
        repeats = repeats[ambiguous]
        repeat_penalties = repeat_penalties[ambiguous]

        positions = np.unique(
            np.concatenate([gap_pos, infix_pos, leet_pos, repeats])[:, None]
            + np.arange(3)
        )
        penalties = np.full((len(positions), 4), np.inf, np.float32)
        penalties[:, LITERAL] = 0
        leet_rows = np.searchsorted(positions, leet_pos)
        penalties[leet_rows, LITERAL] = LITERAL_SIGN_PENALTY
        penalties[np.searchsorted(positions, gap_pos), LITERAL] = gap_keep_penalties
        penalties[leet_rows, FIRST_LETTER:DROPPED] = np.where(
            LETTERS_OF[codes[leet_pos]] > 0, SUBSTITUTION_PENALTY, np.inf
        )
        for droppable, penalty in (
            (infix_pos, SEPARATOR_IN_WORD_PENALTY),
            (gap_pos, gap_drop_penalties),
            (repeats, repeat_penalties),
        ):
            penalties[np.searchsorted(positions, droppable), DROPPED] = penalty
        return positions, penalties


def train_character_model(docs: DataFrame, text_column: str = "text") -> CharacterModel:
    """Train a character trigram model on ``docs``. Each task emits one bounded count table; no text is shuffled."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, np.int64)
        for batch in split_text_batches(batches):
            counts += np.bincount(
                _trigrams(Characters.of(batch["text"], lower_case=True)),
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"trigram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(as_text(text_column).alias("text")).mapInArrow(
        count_trigrams, "trigram long, count long"
    )
    totals = (
        partial_counts.groupBy("trigram").agg(F.sum("count").alias("count")).toArrow()
    )
    trigram_counts = np.zeros(SYMBOLS**3, np.int64)
    trigram_counts[totals["trigram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel.from_counts(trigram_counts)


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``restored`` column with the lowercased, deobfuscated text. Null text becomes the empty string."""
    restored = map_text_batches(
        lambda texts: model.restore(texts).texts(), "string", as_text(text_column)
    )
    return docs.withColumn("restored", restored)


def _trigrams(characters: Characters) -> np.ndarray:
    """Encode the trigram ending at each character. Every text ends in two gaps, which wrap around to pad the first."""
    symbols = characters.look_up(SYMBOL_OF).astype(np.int32)
    return (
        np.roll(symbols, 2) << 2 * SYMBOL_BITS
        | np.roll(symbols, 1) << SYMBOL_BITS
        | symbols
    )


def _gap_penalties(
    separators: np.ndarray, gap_ids: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keep and drop penalties for each of the ``separators`` in chains of spaced-out letters.

    Writers tend to use one separator consistently, so a gap that contains a space and differs from most nearby gaps,
    as in "b.a.d d.o.g", is a word boundary. If the separator is a single space, only the language model can decide.
    """
    offsets = lengths_to_offsets(widths)
    chain_ids = gap_ids - np.arange(len(gap_ids))
    signature = segment_sums(separators, offsets)
    agreement = np.zeros(len(gap_ids), np.int64)
    for lag in (1, 2, 3):
        votes = (chain_ids[lag:] == chain_ids[:-lag]) * np.where(
            signature[lag:] == signature[:-lag], 1, -1
        )
        agreement[lag:] += votes
        agreement[:-lag] += votes
    is_boundary = (agreement < 0) & (segment_sums(separators == ord(" "), offsets) > 0)
    keep_penalties = np.select(
        [is_boundary, signature == ord(" ")],
        [0, CHAIN_WORD_BREAK_PENALTY],
        SEPARATOR_WORD_BREAK_PENALTY,
    )
    return np.repeat(keep_penalties, widths), np.repeat(
        is_boundary * SEPARATOR_IN_WORD_PENALTY, widths
    )


def _in_plain_number(
    leet_pos: np.ndarray,
    characters: Characters,
    is_letter: np.ndarray,
    in_word: np.ndarray,
) -> np.ndarray:
    """Flag the ``leet_pos`` in a number after a name ("mp3") or before a short unit ("3rd") with no leetspeak nearby."""
    offsets = np.append(run_starts(leet_pos - np.arange(len(leet_pos))), len(leet_pos))
    starts = leet_pos[offsets[:-1]]
    lengths = np.diff(offsets)
    ends = starts + lengths
    is_suffix = is_letter[starts - 1] & ~is_letter[ends]
    has_unit = (
        ~in_word[starts - 1]
        & is_letter[ends]
        & ~(in_word[ends + 1] & in_word.take(ends + 2, mode="clip"))
    )
    is_number = (
        segment_sums(SYMBOL_OF[characters.codes[leet_pos]] == DIGIT, offsets) == lengths
    ) & (is_suffix | has_unit)

    # Offset each text's positions so that the obfuscation radius never crosses a text boundary.
    positions = starts + (OBFUSCATION_RADIUS + 1) * np.searchsorted(
        characters.offsets, starts, "right"
    )
    lower, upper = (
        np.searchsorted(positions[~is_number], positions + side * OBFUSCATION_RADIUS)
        for side in (-1, 1)
    )
    return np.repeat(is_number & (lower == upper), lengths)


def _count_in_run(positions: np.ndarray, stride: int, flags: np.ndarray) -> np.ndarray:
    """Count the set ``flags`` in each position's run, where a run is a sequence of positions ``stride`` apart."""
    run_ids = np.cumsum(np.diff(positions, prepend=-stride - 1) != stride)
    return np.bincount(run_ids, flags)[run_ids]
