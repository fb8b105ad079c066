"""Test the built-in jobs and the corpus pipeline on the sample tables."""

import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm import queries
from marketlake.llm.toxicity import score_toxicity, train_toxicity_model
from marketlake.queries.inputs import read_table, read_text_table
from marketlake.session import freeze
from tests.llm.corpus import apply_random_edits, random_text, tokenizer_path
from tests.support import assert_matches_sql, assert_rows, data_dir, sample_folders

SAMPLE_DIR = data_dir(sample_folders()[-1])
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SEPARATORS = [" ", ".", "  ", "/", "\N{ZERO WIDTH SPACE}"]


def read_documents():
    return pq.read_table(os.path.join(SAMPLE_DIR, "documents.parquet")).to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.rule_verdicts, queries.RULE_VERDICTS_SQL),
        (queries.embedding_components, queries.EMBEDDING_COMPONENTS_SQL),
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, query, sql):
    assert_matches_sql(query(spark, SAMPLE_DIR), sql, SAMPLE_DIR)


def test_archived_pages_match_sql_and_are_sorted_by_url_key(spark):
    entries = queries.archived_pages(spark, SAMPLE_DIR)
    assert_matches_sql(
        entries.drop(*queries.INDEX_POSITION_COLUMNS),
        queries.ARCHIVED_PAGES_SQL,
        SAMPLE_DIR,
    )
    keys = [
        key
        for _, _, key in sorted(
            entries.select("shard", "position", "url_key").collect()
        )
    ]
    assert keys == sorted(keys)


def test_token_counts_and_digests_match_tokenizers_library(spark):
    counting_tokenizer, encoding_tokenizer = (
        Tokenizer.from_file(tokenizer_path(name))
        for name in (queries.COUNTING_TOKENIZER, queries.ENCODING_TOKENIZER)
    )
    counts, digests = [], []
    for doc in read_documents():
        text = doc["text"] or ""
        count = len(counting_tokenizer.encode(text).ids)
        ids = encoding_tokenizer.encode(text, add_special_tokens=False).ids
        counts.append((doc["doc_id"], len(text.encode()), count, count > 512))
        decoded = encoding_tokenizer.decode(ids, skip_special_tokens=False)
        digests.append(
            (doc["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_rows(queries.token_counts(spark, SAMPLE_DIR), counts)
    assert_rows(queries.encoded_documents(spark, SAMPLE_DIR), digests)


def test_source_mix_meets_iteratively_computed_targets(spark):
    sizes = Counter()
    for doc in read_documents():
        sizes[doc["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while len(targets) < len(sizes):
        remaining = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(remaining.values())
        capped = {
            source: 2.0 * sizes[source]
            for source in remaining
            if scale * remaining[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in remaining.items()
        }

    by_source = queries.source_mix(spark, SAMPLE_DIR).groupBy(
        "source", "source_size", "target"
    )
    actual = by_source.agg(
        F.abs(F.sum("taken") - F.col("target")) < 10,
        F.bool_and(F.col("taken") <= 2 * F.col("size")),
    )
    assert_rows(
        actual,
        [(source, sizes[source], targets[source], True, True) for source in sizes],
    )


def test_toxicity_classifier_is_accurate_on_held_out_documents(spark):
    sample_dir = data_dir("sf0.1")
    labels = read_table(spark, sample_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion = Counter(map(tuple, scored_df.select("toxic", "predicted").collect()))
    assert (
        confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )


@pytest.fixture(scope="module")
def flagged_shares(spark):
    """Return the fraction of held-out documents predicted as toxic, keyed by (separator, label)."""
    docs = read_text_table(spark, data_dir("sf0.1"), "documents")
    held_out = queries.is_held_out(F.col("doc_id"))
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    model = train_toxicity_model(docs, labels.filter(~held_out))
    # The obfuscation is synthetic: insert a separator between every pair of adjacent letters.
    separators = F.explode(F.lit(["", *SEPARATORS]))
    exploded_df = docs.join(labels.filter(held_out), "doc_id").withColumn(
        "separator", separators
    )
    obfuscated_df = exploded_df.withColumn(
        "text",
        F.regexp_replace("text", F.lit(r"(?<=\p{L})(?=\p{L})"), F.col("separator")),
    )
    flag_rates = (
        score_toxicity(obfuscated_df, model)
        .groupBy("separator", "toxic")
        .agg(F.avg("predicted"))
    )
    return {(separator, toxic): rate for separator, toxic, rate in flag_rates.collect()}


@pytest.mark.parametrize("separator", SEPARATORS)
def test_toxicity_recall_is_robust_to_obfuscation(flagged_shares, separator):
    assert flagged_shares[separator, 1] > flagged_shares["", 1] - 0.05


XFAIL_NO_WORD_BOUNDARIES = pytest.mark.xfail(
    reason="1.5%: without word ends, a listed word also turns up inside longer ones"
)


@pytest.mark.parametrize(
    "separator", [pytest.param(" ", marks=XFAIL_NO_WORD_BOUNDARIES), *SEPARATORS[1:]]
)
def test_toxicity_false_positive_rate_stays_low_under_obfuscation(
    flagged_shares, separator
):
    assert flagged_shares[separator, 0] < 0.01


def test_clusters_near_duplicates_and_retains_dissimilar_documents(spark):
    sample_dir, shingles = data_dir("sf0.01"), {}
    for doc in pq.read_table(os.path.join(sample_dir, "documents.parquet")).to_pylist():
        words = re.findall(r"[^\W_]+", (doc["text"] or "").lower())
        shingles[doc["doc_id"]] = {
            " ".join(words[start : start + 5])
            for start in range(max(1, len(words) - 4))
        }
    clusters = dict(
        queries.near_duplicates(spark, sample_dir)
        .select("doc_id", "class_id")
        .collect()
    )
    similar_ids = set()
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        jaccard = overlap / (len(left_shingles) + len(right_shingles) - overlap)
        assert jaccard < 0.8 or clusters[left_id] == clusters[right_id]
        similar_ids |= {left_id, right_id} if jaccard > 0.6 else set()
    assert (
        set()
        < {doc_id for doc_id, cluster_id in clusters.items() if doc_id != cluster_id}
        <= similar_ids
    )


def test_quality_classifier_is_accurate_on_held_out_documents(spark, tmp_path):
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    held_out = queries.is_held_out(F.col("doc_id"))
    labels.filter(~held_out).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        os.path.join(data_dir("sf0.1"), "documents.parquet")
    )
    scored_df = queries.quality_grades(spark, str(tmp_path)).join(
        labels.filter(held_out), "doc_id"
    )
    confusion = Counter(map(tuple, scored_df.select("quality", "kept").collect()))
    assert (
        confusion[1, False] < 0.005 * confusion[1, True]
        and confusion[0, True] < 0.05 * confusion[0, False]
    )


def test_each_stage_processes_previous_stage_output(spark, frame):
    clean = [
        doc["text"].split("\n")[0]
        for doc in read_documents()
        if len((doc["text"] or "").split("\n")[0]) > 600
    ]
    clean = [
        text
        for text in dict.fromkeys(clean)
        if not re.search(r"[!|#*$%&]|(\b\w+ )\1\1", text)
    ][:5]
    footer = clean[4][:40]
    spam = random_text(0, 80).upper().replace(" ", "!! ")
    texts = [
        *(f"{text}\n{footer}" for text in clean[:3]),
        clean[3],
        apply_random_edits(clean[3], 0, 1),
        spam,
        None,
        "",
    ]
    rows = [
        (doc_id, text, None, None, 0, "mine", "mine")
        for doc_id, text in enumerate(texts)
    ]
    docs = frame(f"{DOCUMENTS_SCHEMA}, kept string, copies string", *rows)
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = freeze(stage(spark, docs, SAMPLE_DIR), "stage")
        assert (
            docs.schema.simpleString() == frame(DOCUMENTS_SCHEMA).schema.simpleString()
        )
        outputs.append(sorted(docs.select("doc_id", "text", "n_chars").collect()))

    assert [row.doc_id for row in outputs[0]] == [0, 1, 2, 3, 4]
    assert outputs[1][:3] == [
        (0, clean[0], len(clean[0])),
        (1, clean[1], len(clean[1])),
        (2, texts[2], 0),
    ]
    assert outputs[2] == outputs[1][:4]
    assert set(outputs[3]) == set(outputs[2]) and 4 < len(outputs[3]) < 8
    assert corpus_pipeline.encode_tokens(spark, docs, SAMPLE_DIR).filter(
        "n_tokens > 100"
    ).count() == len(outputs[3])


def test_line_dedup_stage_drops_mostly_duplicated_documents(spark, frame):
    texts = [
        random_text(0, 60),
        f"{random_text(0, 60)}\n{random_text(1, 5)}",
        random_text(0, 60),
        random_text(2, 5),
    ]
    docs = frame(
        DOCUMENTS_SCHEMA,
        *((doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)),
    )
    assert_rows(
        corpus_pipeline.drop_repeated_lines(spark, docs, SAMPLE_DIR),
        docs.filter("doc_id >= 2").collect(),
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_null_duplicate_and_long_rows_with_colliding_columns(
    spark, frame, stage
):
    labels = pq.read_table(os.path.join(SAMPLE_DIR, "labels.parquet")).to_pylist()
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"] == 1}
    long_text = " ".join(
        doc["text"] or ""
        for doc in read_documents()
        if doc["doc_id"] in high_quality_ids and doc["lang"] == "en"
    )
    assert len(long_text) > 100_000
    rows = [
        (None,) * 5,
        *[(1, "Some words, and more of them.", "en", "a", 29)] * 2,
        (2, long_text, "en", "b", 0),
    ]
    colliding_columns = ", ".join(
        f"{name} string"
        for name in ("kept", "n_dropped", "class_id", "copies", "size", "n_tokens")
    )
    result = stage(
        spark,
        frame(
            f"{DOCUMENTS_SCHEMA}, {colliding_columns}",
            *((*row, *["mine"] * 6) for row in rows),
        ),
        SAMPLE_DIR,
    )
    digest, texts = F.sha2("text", 256), [rows[1][1], long_text]
    if stage is corpus_pipeline.encode_tokens:
        tokenizer = Tokenizer.from_file(tokenizer_path(queries.ENCODING_TOKENIZER))
        ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        digest, texts = F.col("decoded_sha256"), tokenizer.decode_batch(
            ids, skip_special_tokens=False
        )
    row_counts = Counter(
        map(
            tuple,
            result.filter("doc_id IS NOT NULL").select("doc_id", digest).collect(),
        )
    )
    assert row_counts.keys() == {(1, sha256(texts[0])), (2, sha256(texts[1]))}
    assert row_counts[1, sha256(texts[0])] == (
        4 if stage is corpus_pipeline.mix_to_weights else 2
    )


def test_pipeline_handles_empty_corpus(spark, frame, tmp_path):
    frame(DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    frame("doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
