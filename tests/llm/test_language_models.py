"""Test the language models on synthetic text against symbol-by-symbol reference implementations."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketlake.llm import queries, tallies
from marketlake.llm.adaptive_ppm import compute_code_lengths, score_adaptive_ppm
from marketlake.llm.ppm import PpmModel, pack_grams, score_ppm, train_ppm
from marketlake.llm.unigram import score_unigram, train_unigram
from marketlake.queries.inputs import read_table
from marketlake.session import freeze
from tests.llm.corpus import DOCS_SCHEMA, random_text
from tests.support import (
    assert_rows,
    data_dir,
    connect_duckdb,
    get_physical_plan,
    sample_folders,
)

TRAINING_TEXTS = [
    "abracadabra",
    "abracadabra",
    "The cat, THE Ünïcode 🚀",
    None,
    "",
    " a\x0bb\x1cc d\n",
    random_text(0, 400),
]
HELD_OUT_TEXTS = [
    "abraxas",
    "\x00zzz ÿ",
    "cadabra the",
    random_text(1, 30),
    "ab" * 600_000,
    "x" * 100,
]
COLLIDING_COLUMNS_SCHEMA = ", ".join(
    f"{name} string"
    for name in ("id", "row", "key", "n", "rest", "bits", "score", "sums")
)


class ReferencePpm:
    """Trie-based PPM model that trains byte by byte and scores with an explicit exclusion set."""

    def __init__(self, texts, order, discount):
        self.order = order
        self.discount = discount
        self.trie = defaultdict(Counter)
        for context, byte in (step for text in texts for step in self.steps(text)):
            self.learn(context, byte)

    def learn(self, context, byte):
        for start in range(self.order + 1):
            self.trie[context[start:]][byte] += 1
            if self.trie[context[start:]][byte] > 1:
                break

    def steps(self, text):
        padded = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return (
            (padded[end - self.order : end], padded[end])
            for end in range(self.order, len(padded))
        )

    def probability(self, context, byte):
        excluded, probability = set(), 1.0
        for counts in filter(
            None, (self.trie.get(context[start:]) for start in range(self.order + 1))
        ):
            escape = len(counts) * (1 - self.discount)
            total = escape + sum(
                count - self.discount
                for symbol, count in counts.items()
                if symbol not in excluded
            )
            if byte in counts:
                return probability * (counts[byte] - self.discount) / total
            probability *= escape / total
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def bits(self, text):
        return -sum(
            count * math.log2(self.probability(*step))
            for step, count in Counter(self.steps(text)).items()
        )


def adaptive_bits(text, order, discount):
    model = ReferencePpm([], order, discount)
    code_lengths = []
    for step in model.steps(text):
        code_lengths.append(-math.log2(model.probability(*step)))
        model.learn(*step)
    return math.fsum(code_lengths)


@pytest.fixture(scope="module")
def rows():
    return [
        *enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS),
        (0, "another text with the first id"),
        (1, TRAINING_TEXTS[1]),
        (None, "no id"),
    ]


@pytest.fixture(scope="module")
def docs(frame, rows):
    return frame(
        f"{DOCS_SCHEMA}, {COLLIDING_COLUMNS_SCHEMA}",
        *((*row, *["mine"] * 8) for row in rows),
        partitions=2,
    )


def assert_close(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[-1]))
        for rows in (actual.collect(), expected)
    )
    approx_rows = [
        [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        ]
        for row in expected
    ]
    assert [list(row) for row in actual] == approx_rows


@pytest.mark.parametrize("context", [b"abra", b"zbra", b"zzzz", b"\xff" * 4])
def test_reference_model_probabilities_sum_to_one(context):
    model = ReferencePpm(TRAINING_TEXTS, 4, 0.5)
    assert sum(
        model.probability(context, byte) for byte in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, escape, shared_grams", [(4, "D", 10**6), (6, "C", 40), (0, "D", 0)]
)
def test_code_lengths_match_reference_model(
    frame, docs, rows, monkeypatch, order, escape, shared_grams
):
    monkeypatch.setattr(tallies, "KEYS_PER_TASK", 100)
    model = train_ppm(
        frame(DOCS_SCHEMA, *enumerate(TRAINING_TEXTS), partitions=3), order, escape
    )
    reference = ReferencePpm(TRAINING_TEXTS, order, {"C": 0, "D": 0.5}[escape])
    lengths = [
        (doc_id, reference.bits(text), len((text or "").encode()) + 1)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, bits, bits / length, -bits * math.log10(2))
        for doc_id, bits, length in lengths
    ]
    assert_close(score_ppm(docs, model, shared_grams=shared_grams), expected)


@settings(max_examples=300)
@given(
    st.lists(
        st.text("aAb ", max_size=120) | st.text(max_size=60), min_size=1, max_size=4
    ),
    st.integers(0, 6),
    st.sampled_from([0.0, 0.5]),
)
def test_adaptive_code_lengths_match_reference_model(texts, order, discount):
    actual = compute_code_lengths(
        *pack_grams(pa.array(texts), order, True), order, discount
    )
    assert list(actual) == pytest.approx(
        [adaptive_bits(text, order, discount) for text in texts], rel=1e-9
    )


def test_adaptive_scoring_handles_edge_case_rows(frame, docs, rows):
    lengths = [
        (doc_id, adaptive_bits(text, 4, 0.5), len((text or "").encode()) + 1)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, "mine", bits, bits / length, -bits * math.log10(2))
        for doc_id, bits, length in lengths
    ]
    assert_close(
        score_adaptive_ppm(docs).select(
            "doc_id", "sums", "bits", "bits_per_byte", "score"
        ),
        expected,
    )
    assert score_adaptive_ppm(frame(DOCS_SCHEMA)).isEmpty()
    assert "Exchange" not in get_physical_plan(
        score_adaptive_ppm(frame(DOCS_SCHEMA, (1, "a")))
    )


def test_model_save_round_trips_and_rejects_overwrite(spark, frame, tmp_path):
    docs_df = frame(DOCS_SCHEMA, (1, "ABRAcadabra"), (2, None), (3, "zebra"))
    model_dir = str(tmp_path / "model")
    model = train_ppm(docs_df.filter("doc_id < 3"), order=1, lower_case=False)
    model.save(model_dir)
    assert_close(
        score_ppm(docs_df, PpmModel.load(spark, model_dir)),
        score_ppm(docs_df, model).collect(),
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(model_dir)


@pytest.mark.parametrize("shared_tokens", [0, 10**6])
def test_unigram_scores_match_laplace_smoothing_formula(
    frame, docs, rows, shared_tokens
):
    def tokenize(text):
        return [
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            "end",
        ]

    training_texts = [*TRAINING_TEXTS, "x" * 100]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    freqs_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / total) for c in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]
    model = train_unigram(frame(DOCS_SCHEMA, *enumerate(training_texts), partitions=3))
    assert_close(score_unigram(docs, model, shared_tokens=shared_tokens), expected)


def test_handles_empty_input(frame):
    empty_df = frame(DOCS_SCHEMA)
    single_doc_df = frame(DOCS_SCHEMA, (1, "é a"))
    ppm = train_ppm(empty_df, order=1)
    unigram = train_unigram(empty_df)
    assert_rows(score_ppm(single_doc_df, ppm).select("bits"), [(40.0,)])
    assert_rows(score_unigram(single_doc_df, unigram), [(1, 3, 0, 0.0)])
    assert (
        score_ppm(empty_df, ppm).isEmpty()
        and score_unigram(empty_df, unigram).isEmpty()
    )


def test_most_frequent_never_exceeds_limit(spark):
    counts = spark.range(1000).selectExpr(
        "id AS key", "IF(id < 5, 1000 * (id + 1), 7) AS n"
    )
    assert [
        tallies.most_frequent(counts, limit).count() for limit in (0, 3, 999, 1000)
    ] == [0, 3, 5, 1000]


def test_job_matches_sql_and_separates_held_out_documents_by_quality(spark):
    sample_dir = data_dir(sample_folders()[-1])
    scores = freeze(queries.language_model_scores(spark, sample_dir), "scores")
    with connect_duckdb(sample_dir) as connection:
        ids = [
            doc_id
            for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
        connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
        assert_close(
            scores.drop("score", "bits_per_byte"),
            connection.sql(queries.BASELINE_SCORES_SQL).fetchall(),
        )
    labelled_df = scores.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    bits_by_quality = dict(
        labelled_df.groupBy("quality").agg(F.avg("bits_per_byte")).collect()
    )
    assert bits_by_quality[1] < 3.5 and bits_by_quality[1] < bits_by_quality[0]
