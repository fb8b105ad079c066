"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, source mixing, and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All
stages except the last return ``DOCUMENT_COLUMNS``. Extra input columns are dropped, regardless of their names.
Empty input produces empty output at every stage. Texts are never truncated, and duplicate rows are treated
identically. The quality filter does not target toxic text: filter it separately with ``score_toxicity``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.bpe import encode_documents
from marketlake.llm.line_dedup import deduplicate_lines
from marketlake.llm.mixing import repeat_by_copies
from marketlake.llm.near_duplicates import cluster_near_duplicates
from marketlake.llm.quality_classifier import grade_documents
from marketlake.llm.queries import (
    ENCODING_TOKENIZER,
    mix_by_source_order,
    quality_model,
)
from marketlake.queries.inputs import read_text_table
from marketlake.session import freeze

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A document made up mostly of repeated lines is reduced to a fragment that no longer matches its near-duplicates.
MIN_RETENTION_RATIO = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, scoring rows independently with a model fit on ``sf_dir``'s labels."""
    return (
        grade_documents(docs, quality_model(spark, sf_dir))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in three or more documents, keeping each only in the last document.

    Documents that lose over half their words are dropped. Null and empty texts are kept. ``n_chars`` is
    recomputed for shortened texts.
    """
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    deduplicated_df = deduplicate_lines(docs, min_kept_share=MIN_RETENTION_RATIO)
    return deduplicated_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster. Texts without words form one cluster; null IDs are kept."""
    return cluster_near_duplicates(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document zero, one or two times. Drop texts without words."""
    return repeat_by_copies(mix_by_source_order(docs)).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and a hash of the decoded text. Null or empty texts have no tokens."""
    encoded_df = encode_documents(docs, ENCODING_TOKENIZER, with_decoded=True)
    decoded_hash = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", decoded_hash
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, sf_dir), name)
    return docs
