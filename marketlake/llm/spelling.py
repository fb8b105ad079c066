"""Group spelling variants in a corpus by mapping each rare word to a much more frequent word at edit distance 1."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_id, sort_merge_join, as_text
from marketlake.llm.pivotal_grams import MIN_WORD_LENGTH, find_one_edit_pairs
from marketlake.session import freeze

# Matches a run of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
LETTER_RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_word_occurrences(
    docs: DataFrame,
    pattern: str = LETTER_RUN_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and ``word`` for every match of ``pattern`` in each full text, lowercasing only A to Z.

    Null or empty texts produce no words. Duplicate rows produce duplicate occurrences.
    """
    matches = F.explode(
        F.regexp_extract_all(as_text(text_column), F.lit(pattern), 0)
    ).alias("word")
    # lower() and translate() are equivalent for ASCII words, and lower() is much faster.
    is_ascii = F.octet_length("word") == F.length("word")
    lowercased = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", ascii_uppercase, ascii_lowercase)
    )
    return docs.select(as_id(id_column).alias(id_column), matches).withColumn(
        "word", lowercased
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    word_column: str = "word",
) -> DataFrame:
    """Return one row per word with at least ``min_length`` code points and at least ``min_count`` occurrences.

    ``n`` is the word's count, and ``n_near`` is the number of qualifying words at edit distance 1 (one code point
    inserted, deleted or substituted). The most frequent neighbour, with ties broken by code point order, is the
    word's ``form`` if its count, ``form_n``, is at least ``ratio`` times ``n``; otherwise both are null. ``root``
    is the last word in the chain of forms and identifies the group.

    Null words and other columns are ignored. There is no maximum word length. Empty input returns no rows.
    """
    if min_length < MIN_WORD_LENGTH or ratio <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_WORD_LENGTH}, and ratio above 1"
        )
    counts_df = (
        occurrences.select(as_text(word_column).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    # One predicate on both columns isn't pushed below the aggregation, so an expensive word expression runs only once.
    words_df = counts_df.filter(
        F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    )
    words_df = freeze(words_df, "words")

    edges = F.inline(
        F.array(
            F.struct("left", "right"), F.expr("struct(right AS left, left AS right)")
        )
    )
    best = F.min(
        F.struct((-F.col("right.n")).alias("minus_n"), F.col("right.word"))
    ).alias("best")
    neighbours_df = (
        find_one_edit_pairs(words_df)
        .select(edges)
        .groupBy("left.word")
        .agg(F.count("*").alias("n_near"), best)
    )
    meets_ratio = -F.col("best.minus_n") >= ratio * F.col("n")
    forms_df = sort_merge_join(words_df, neighbours_df, "word", "left").select(
        "word",
        F.when(meets_ratio, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(meets_ratio, -F.col("best.minus_n")).alias("form_n"),
    )
    forms_df = freeze(forms_df, "forms")
    resolved_df = sort_merge_join(forms_df, _resolve_roots(forms_df), "word", "left")
    return resolved_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for each word that has a form, using pointer jumping.

    Counts increase along a chain of forms, so chains are short and acyclic. Each iteration halves the remaining path.
    """
    pointers_df = forms_df.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hop_df = sort_merge_join(
            pointers_df, pointers_df.toDF("root", "beyond"), "root", "left"
        )
        updated_df = next_hop_df.selectExpr(
            "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS moved"
        )
        updated_df = freeze(updated_df, "roots")
        pointers_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return pointers_df
