"""Predefined jobs over a directory of tables, each a function of ``(spark, data_dir)`` with production settings.

Jobs that can be expressed in SQL are followed by the DuckDB reference query that the tests compare them against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.bpe import encode_documents
from marketlake.llm.capture_index import build_capture_index
from marketlake.llm.columns import sort_merge_join, as_text
from marketlake.llm.embedding_dedup import find_embedding_duplicates
from marketlake.llm.line_dedup import deduplicate_lines
from marketlake.llm.mixing import mix_sources
from marketlake.llm.near_duplicates import cluster_near_duplicates
from marketlake.llm.ordinal import OrdinalModel
from marketlake.llm.ppm import score_ppm, train_ppm
from marketlake.llm.quality_classifier import grade_documents, train_quality_model
from marketlake.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from marketlake.llm.token_counts import count_tokens
from marketlake.llm.toxicity import score_toxicity, train_toxicity_model
from marketlake.llm.unigram import score_unigram, train_unigram
from marketlake.llm.warc import write_warc
from marketlake.queries.inputs import read_table, read_text_table
from marketlake.session import scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_RATIO = 1.5
MIX_MAX_REPEATS = 2
FOLDS = 5
LANGUAGE_MODEL_FOLDS, HELD_OUT_FOLD = 7, 2
JUNK, READABLE_BUT_TOXIC, CLEAN = range(3)
# The pages have no fetch timestamp, so they are all treated as captures from a single crawl.
CRAWL_TIME = "2025-01-01 00:00:00"
INDEX_POSITION_COLUMNS = ("url_key", "shard", "position")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return cluster_near_duplicates(
        read_text_table(spark, data_dir, "documents")
    ).select("doc_id", "class_id", "kept")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality rule results, using its source as the host."""
    results_df = apply_quality_rules(read_text_table(spark, data_dir, "documents"))
    return results_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_words_left",
    )


RULE_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS three
    FROM words WINDOW later AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)),
lines AS (
    SELECT doc_id, source, line, len(words) AS n_words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
          FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM docs))
    WHERE len(words) > 0),
judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) > greatest(
                  5, 0.001 * (SELECT count(*) FROM docs WHERE docs.source IS NOT DISTINCT FROM lines.source)) AS gone
    FROM lines),
per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (gone) AS n_lines_removed,
           sum(n_words) FILTER (NOT gone) AS n_words_left
    FROM judged_lines GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           (SELECT count(DISTINCT place) FROM repeated WHERE repeated.doc_id = docs.doc_id) AS n_repeat_words,
           coalesce(n_lines_removed, 0) AS n_lines_removed, coalesce(n_words_left, 0)::BIGINT AS n_words_left
    FROM docs LEFT JOIN per_document USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND NOT (n_lines_removed > 0 AND (n_words_left < 20 OR 4 * n_words_left < n_words)) AS kept,
       n_lines_removed, n_words_left
FROM measured
"""


def mix_by_source_order(docs: DataFrame) -> DataFrame:
    """Run ``mix_sources``, assigning ``SOURCE_WEIGHTS`` round-robin to sources in code point order, nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    sources_df = docs.select(F.col("source").cast("string")).distinct()
    weights_df = sources_df.withColumn(
        "weight", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index)
    )
    return mix_sources(docs, weights_df, MIX_BUDGET_RATIO, MIX_MAX_REPEATS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix 1.5 times the size of the corpus."""
    mixed_df = mix_by_source_order(read_text_table(spark, data_dir, "documents"))
    sampled_words = F.col("size") * F.col("copies")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train a quality model on three grades derived from the labels: junk, readable but toxic, and clean."""
    readable_grade = F.when(F.col("toxic") == 1, READABLE_BUT_TOXIC).otherwise(CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, readable_grade
    )
    ratings_df = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return train_quality_model(
        read_text_table(spark, data_dir, "documents"), ratings_df, grades=CLEAN + 1
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and the probability of a grade above junk, which determines ``kept``."""
    graded_df = grade_documents(
        read_text_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    counts_df = count_tokens(
        read_text_table(spark, data_dir, "documents"), COUNTING_TOKENIZER
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, build the capture index from those files, and return each page's entry.

    ``shard`` and ``position`` locate the entry in the index, which is sorted by ``url_key``.
    """
    warc_dir = scratch_path(spark, "warc")
    write_warc(
        read_table(spark, data_dir, "pages"), warc_dir, captured_at=F.lit(CRAWL_TIME)
    )
    index = build_capture_index(spark, warc_dir)
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        *INDEX_POSITION_COLUMNS,
    )


# Covers every column except INDEX_POSITION_COLUMNS.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN largest END AS refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
             max(page_id) OVER (PARTITION BY payload) AS largest,
             payload_bytes >= 1000 AND page_id < largest AS is_revisit
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, connected component and ``kept`` flag."""
    components_df = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return components_df.select("vec_id", "n_links", "component_id", "kept")


EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lines deduplication drops from each document, and a digest of the remaining text."""
    deduped_df = deduplicate_lines(read_text_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(as_text("text"), 256).alias("kept_sha256"),
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
              AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    encoded_df = encode_documents(
        read_text_table(spark, data_dir, "documents"),
        ENCODING_TOKENIZER,
        with_decoded=True,
    )
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the fold whose labels are held out for evaluation."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs = read_text_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and the unigram baseline, trained with one fold held out."""
    held_out = (
        F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_MODEL_FOLDS == HELD_OUT_FOLD
    )
    docs = read_text_table(spark, data_dir, "documents")
    unigram = train_unigram(docs.filter(~held_out))
    baseline_df = score_unigram(docs, unigram).withColumnRenamed("score", "base_score")
    return sort_merge_join(
        baseline_df, score_ppm(docs, train_ppm(docs.filter(~held_out))), "doc_id"
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


# DuckDB has no CRC-32 function, so the query reads doc_id and held_out from a ``folds`` table.
BASELINE_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' end ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       fsum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""
