"""Rule-based quality filtering using per-document text metrics and per-host boilerplate line removal.

Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import (
    WORD_PATTERN,
    bind_once,
    as_text,
    with_derived_columns,
    split_words,
)
from marketlake.llm.lines import split_lines, explode_lines, row_key, remove_lines
from marketlake.session import freeze

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
START_BITS = 32
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated trigrams. A line is boilerplate if the number of a host's documents containing it exceeds
    ``max_line_documents`` and their fraction exceeds ``max_line_share``. A document is flagged as ``depleted`` if
    boilerplate removal leaves fewer than ``min_words_left`` words, or less than ``min_percent_left`` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.001
    min_words_left: int = 20
    min_percent_left: int = 25


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Remove boilerplate lines from ``docs`` and add quality metrics and pass/fail flags.

    The :func:`compute_text_metrics` columns and ``base_failed`` describe the original text. ``n_lines_removed``,
    ``n_words_left`` and ``depleted`` describe the removal. ``kept`` is true if neither check failed.

    Lines are normalized for comparison by lowercasing, collapsing whitespace and replacing every number with 0.
    Blank lines are never removed. Null hosts are grouped as one host. A null or empty text has no words and fails.
    Duplicate rows count as one document and get the same result; rows that only share an id, or have a null id,
    are counted separately.
    """
    host = F.col(host_column).cast("string")
    key = row_key(id_column, text_column, host)
    words = split_words(F.col("line"))
    lines = explode_lines(docs, key, text_column, host.alias("host")).withColumn(
        "words", words
    )
    normalized = F.regexp_replace(F.lower(F.array_join("words", " ")), "[0-9]+", "0")
    hashed_lines = lines.select(
        *key,
        "host",
        "line_no",
        F.size("words").alias("n_words"),
        F.xxhash64("host", normalized).alias("line_hash"),
    )
    hashed_lines = freeze(hashed_lines, "lines")
    boilerplate_lines = hashed_lines.join(
        _find_boilerplate_lines(hashed_lines, rules), "line_hash", "semi"
    ).select(*key, "line_no", "n_words")

    def build_output_columns(removed_lines: Column) -> dict[str, Column]:
        words_left = F.col("n_words") - F.aggregate(
            removed_lines["n_words"], F.lit(0), lambda total, count: total + count
        )
        too_few_words = (words_left < rules.min_words_left) | (
            100 * words_left < rules.min_percent_left * F.col("n_words")
        )
        depleted = (F.size(removed_lines) > 0) & too_few_words
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > rules.max_repeat_percent * F.col("n_words")
        base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
        return {
            "base_failed": base_failed,
            "n_lines_removed": F.size(removed_lines).cast("long"),
            "n_words_left": words_left,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }

    return remove_lines(
        compute_text_metrics(docs, text_column),
        boilerplate_lines,
        key,
        text_column,
        build_output_columns,
    )


def compute_text_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add five count columns to ``docs``, all 0 for a null or empty text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words
    - ``n_symbols``: characters that are typical of markup and spam
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once, including its first occurrence
    """
    text = as_text(text_column)
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            bind_once(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(METRIC_COLUMNS, counts)
            )
        )

    return with_derived_columns(
        docs,
        bind_once(split_words(text), build_metrics),
        lambda metrics: {name: metrics[name] for name in METRIC_COLUMNS},
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting within each row to find duplicates without a shuffle.

    Integers sort fastest, so each n-gram is first packed into a long: its hash, with its start index in the low bits.
    Only the few n-grams with a duplicate hash are then compared as strings to rule out collisions.
    """
    num_ngrams = F.size(words) - WINDOW_WORDS + 1

    def get_positions(start: Column) -> list[Column]:
        return [start + offset for offset in range(WINDOW_WORDS)]

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, position) for position in get_positions(start)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(
            F.hash(*get_ngram(start)).cast("long"), START_BITS
        ).bitwiseOR(start.cast("long"))

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << START_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    packed_ngrams = F.transform(F.slice(words, 1, num_ngrams), pack_ngram)
    candidates = _filter_duplicates_by_key(
        packed_ngrams, lambda packed: F.shiftright(packed, START_BITS)
    )
    starts = _filter_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda candidate: candidate["text"]
    )["start"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.array(*get_positions(start)))
    )
    return F.when(
        num_ngrams > 1, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. The key must be a prefix of the items' sort order."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, index - 1))) | (
                key(item) == key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(F.sort_array(items), keep_adjacent_duplicates)


def _find_boilerplate_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the hashes of lines that exceed both document frequency thresholds.

    Counting distinct documents aggregates by document first, which mitigates skew from a hot line or host.
    """
    doc_count = F.count_distinct(F.struct("id", "version"))
    host_counts = (
        lines.filter("line_no = 0")
        .groupBy("host")
        .agg(doc_count.alias("host_documents"))
    )
    line_counts = (
        lines.filter("n_words > 0")
        .groupBy("host", "line_hash")
        .agg(doc_count.alias("documents"))
    )
    frequent_lines = line_counts.filter(
        F.col("documents") > rules.max_line_documents
    ).alias("line")
    with_host_counts = frequent_lines.join(
        host_counts.alias("all"), F.col("line.host").eqNullSafe(F.col("all.host"))
    )
    return with_host_counts.filter(
        F.col("documents") > rules.max_line_share * F.col("host_documents")
    ).select("line_hash")
