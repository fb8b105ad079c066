"""Tests for the line-level operators: quality rules and line deduplication."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from marketlake.llm.line_dedup import LineIndex, deduplicate_lines
from marketlake.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.llm.corpus import DOCS_SCHEMA, DOCS_WITH_SOURCE_SCHEMA, random_text
from tests.support import assert_rows, get_physical_plan

LINE_HASHES_SCHEMA = "line_hash binary, id long"


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(frame):
    rng = random.Random(0)
    parts = ["a ", "b ", "a\n", "\t", "\n", "<🚀> ", "\xa0", "\r\n", "\x85 "]
    texts = [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        *("".join(rng.choices(parts, k=size)) for size in range(80)),
    ]
    texts.append(random_text(1, 50_000) + " " + random_text(1, 30_000))
    actual = compute_text_metrics(frame(DOCS_SCHEMA, *enumerate(texts))).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows(
        actual, [(doc_id, *measures(text or "")) for doc_id, text in enumerate(texts)]
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(frame):
    # With this many distinct trigrams, about ten pairs collide on a 32-bit hash.
    text = " ".join(map(str, range(300_000)))
    assert_rows(
        compute_text_metrics(frame(DOCS_SCHEMA, (1, text))).select(
            "n_words", "n_repeat_words"
        ),
        [(300_000, 0)],
    )


def test_counts_boilerplate_per_host_and_rejects_depleted_documents(frame):
    menu = random_text(0, 55)
    rows = [
        (1, f"{random_text(1, 60)}\n{menu} page 1\n\n{menu} page 1", "shop"),
        (2, f"  {menu.upper()}  page 22\n{random_text(2, 60)}", "shop"),
        (3, f"{menu} page 333\n{random_text(3, 5)}", "shop"),
        *[(4, f"{menu} page 1", "blog")] * 3,
        (None, f"{menu} page 1", "blog"),
        *((doc_id, f"Home\n{random_text(doc_id, 50)}", None) for doc_id in (5, 6, 7)),
        (8, None, None),
        (9, random_text(9, 49), "blog"),
    ]
    docs = frame(
        f"{DOCS_WITH_SOURCE_SCHEMA}, line string, n_words string, host int",
        *((*row, "x", "y", 0) for row in rows),
    )
    actual = apply_quality_rules(
        docs, QualityRules(max_line_documents=2, max_repeat_percent=70)
    )
    assert_rows(
        actual.select(
            "doc_id", "text", "n_lines_removed", "base_failed", "depleted", "kept"
        ),
        [
            (1, f"{random_text(1, 60)}\n", 2, False, False, True),
            (2, random_text(2, 60), 1, False, False, True),
            (3, random_text(3, 5), 1, False, True, False),
            *(
                (doc_id, f"{menu} page 1", 0, False, False, True)
                for doc_id in (4, 4, 4, None)
            ),
            *(
                (doc_id, random_text(doc_id, 50), 1, False, False, True)
                for doc_id in (5, 6, 7)
            ),
            (8, None, 0, True, False, False),
            (9, random_text(9, 49), 0, True, False, False),
        ],
    )
    share_threshold_df = apply_quality_rules(
        docs, QualityRules(max_line_documents=2, max_line_share=0.8)
    )
    assert_rows(
        share_threshold_df.where("n_lines_removed > 0").select("source").distinct(),
        [("shop",)],
    )


@pytest.mark.parametrize("batches", [1, 7])
def test_line_dedup_matches_reference(frame, batches):
    rng = random.Random(batches)
    lines = [
        *(random_text(seed, 6) for seed in range(60)),
        "",
        "short line",
        "É" * 20,
        "é" * 20,
        "🚀" * 19,
    ]
    formatters = [str, str, str.upper, " \t{}\r".format]
    texts = [
        "\n".join(rng.choice(formatters)(rng.choice(lines)) for _ in range(size % 9))
        for size in range(50)
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (None, texts[8]),
        (8, texts[17]),
        (60, None),
    ]
    rows.append((-5, "\n".join([lines[0], "short line"] * 20_000)))

    def normalize(line):
        return line.strip(" \t\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(ids) < 3 or doc_id == max(ids - {None})

    expected = []
    for doc_id, text in rows:
        input_lines = (text or "").split("\n")
        output_lines = [line for line in input_lines if should_keep(doc_id, line)]
        expected.append(
            (
                doc_id,
                text and "\n".join(output_lines),
                len(input_lines) - len(output_lines),
                "x",
                len(input_lines),
            )
        )
    docs = frame(
        f"{DOCS_SCHEMA}, n_dropped string, version string",
        *((*row, "mine", "x") for row in rows),
        partitions=3,
    )
    assert_rows(deduplicate_lines(docs, batches=batches), expected)


def test_index_compacts_and_ignores_incomplete_run_on_reopen(spark, frame, tmp_path):
    def make_batch(batch_id):
        return frame(
            LINE_HASHES_SCHEMA,
            *((hashlib.md5(b"%d" % line).digest(), batch_id) for line in (0, batch_id)),
        )

    index = LineIndex(spark, str(tmp_path), buckets=2, fan_in=2)
    for batch_id in range(5):
        index.add(make_batch(batch_id))
    assert [(run.level, run.first, run.last) for run in index.runs] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    (tmp_path / "level1_batches4to5_buckets2_stopped").mkdir()
    reopened = LineIndex(spark, str(tmp_path), fan_in=2)
    assert reopened.runs == index.runs
    reopened.add(make_batch(4))
    assert_rows(reopened.copies(make_batch(4)), [(hashlib.md5(b"0").digest(), 4)])


def test_incremental_dedup_drops_lines_retained_by_earlier_crawl(
    spark, frame, tmp_path
):
    line = random_text(0, 8)
    index = LineIndex(spark, str(tmp_path), buckets=2)
    assert_rows(
        deduplicate_lines(frame(DOCS_SCHEMA, (1, line)), index=index).select("text"),
        [(line,)],
    )
    second_crawl = deduplicate_lines(
        frame(DOCS_SCHEMA, (2, line), (3, f"{line}\nmine")), batches=1, index=index
    )
    assert_rows(second_crawl.select("doc_id", "text"), [(2, ""), (3, "mine")])


def test_document_frequency_accumulates_across_crawls_and_reruns_are_idempotent(
    spark, frame, tmp_path
):
    def count_dropped_lines(doc_id):
        index = LineIndex(spark, str(tmp_path), buckets=2)
        return (
            deduplicate_lines(
                frame(DOCS_SCHEMA, (doc_id, random_text(0, 8))), batches=1, index=index
            )
            .first()
            .n_dropped
        )

    assert [count_dropped_lines(doc_id) for doc_id in (1, None, None, 3, 4, 1)] == [
        0,
        0,
        0,
        1,
        1,
        0,
    ]
    runs = LineIndex(spark, str(tmp_path)).runs
    assert spark.read.parquet(*(str(tmp_path / run.name) for run in runs)).count() == 3


def test_drops_documents_below_min_kept_share(frame):
    line = random_text(0, 10)
    rows = [
        (1, line),
        (2, f"{line}\n{random_text(2, 9)}"),
        (3, f"{line}\n{random_text(3, 10)}"),
        (4, line),
        (5, None),
        (6, ""),
    ]
    actual = deduplicate_lines(frame(DOCS_SCHEMA, *rows), batches=1, min_kept_share=0.5)
    assert_rows(
        actual,
        [
            (3, random_text(3, 10), 2, 1),
            (4, line, 1, 0),
            (5, None, 1, 0),
            (6, "", 1, 0),
        ],
    )


def test_index_lookup_does_not_shuffle_existing_runs(spark, frame, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=4, fan_in=5)
    for batch_id in range(2):
        index.add(frame(LINE_HASHES_SCHEMA, (b"%d" % batch_id, batch_id)))
    plan = get_physical_plan(
        index.copies(frame(LINE_HASHES_SCHEMA, (b"1", 2), partitions=2))
    )
    assert plan.count("FileScan") == plan.count("Bucketed: true") == 2
    assert not re.search(r"Exchange[^\n]*\n[^\n]*(\n[^\n]*){0,2}FileScan", plan)


def test_batch_merge_does_not_shuffle_existing_runs(
    spark, frame, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), buckets=4, fan_in=5)
    plans = []
    for batch_id in range(2):
        index.add(frame(LINE_HASHES_SCHEMA, (b"%d" % batch_id, batch_id)))
    monkeypatch.setattr(
        index, "_write", lambda hashes, *_: plans.append(get_physical_plan(hashes))
    )
    index.add(frame(LINE_HASHES_SCHEMA, (b"2", 2), partitions=2))
    assert plans[0].count("SortMergeJoin") == plans[0].count("Bucketed: true") == 2
    assert not re.search(r"Exchange[^\n]*\n[^\n]*(\n[^\n]*)?FileScan", plans[0])


@pytest.mark.parametrize("operator", [apply_quality_rules, deduplicate_lines])
def test_operator_handles_empty_input_and_uses_no_python_udfs(frame, operator):
    result = operator(frame(DOCS_WITH_SOURCE_SCHEMA))
    assert result.isEmpty()
    assert not re.search(
        "Python|Pandas|InArrow",
        get_physical_plan(operator(frame(DOCS_WITH_SOURCE_SCHEMA, (1, "a", "b")))),
    )
