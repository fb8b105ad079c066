"""Tests for the quality and toxicity classifiers. All texts, including the insults, are synthetic."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import deobfuscation, ordinal
from marketlake.llm.ordinal import (
    SparseFeatures,
    fit_ordinal,
    sample_labelled_documents,
)
from marketlake.llm.quality_classifier import grade_documents, train_quality_model
from marketlake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import DOCS_SCHEMA, random_text
from tests.support import assert_rows

INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "stuuuupid": "stupid",
    "l o s e r": "loser",
    "$tup1d": "stupid",
    "i.d.i.o.t": "idiot",
}


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -2.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    values = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    rows, columns = np.divmod(np.arange(values.size), 3)
    model = fit_ordinal(
        SparseFeatures(len(values), rows, columns, values.ravel()),
        grades,
        3,
        4,
        penalty=0.1,
    )
    assert np.allclose(model.weights, weights, atol=0.07) and np.allclose(
        model.thresholds, thresholds, atol=0.07
    )
    with pytest.raises(ValueError, match="from 0 to 1"):
        fit_ordinal(
            SparseFeatures(len(values), rows, columns, values.ravel()),
            grades,
            3,
            2,
            penalty=0.1,
        )


def test_fit_minimizes_reference_loss():
    rng = np.random.default_rng(2)
    values = rng.normal(size=(60, 2))
    grades = rng.integers(0, 3, 60)

    def loss(parameters):
        weights = parameters[:2]
        thresholds = [-np.inf, *parameters[2:], np.inf]
        examples = [*zip(values @ weights, grades), *((0, grade) for grade in range(3))]
        tail_probs = (
            (
                1 / (1 + np.exp(threshold - score))
                for threshold in thresholds[grade : grade + 2]
            )
            for score, grade in examples
        )
        return weights @ weights / 2 - sum(
            np.log(p_at_least - p_above) for p_at_least, p_above in tail_probs
        )

    model = fit_ordinal(
        SparseFeatures(60, *np.divmod(np.arange(120), 2), values.ravel()),
        grades,
        2,
        3,
        penalty=1,
    )
    fitted = np.concatenate([model.weights, model.thresholds])
    assert all(
        loss(fitted) < loss(fitted + step)
        for step in 0.02 * np.vstack([np.eye(4), -np.eye(4)])
    )


def test_fit_has_low_memory_overhead_and_logs_iteration_limit(monkeypatch, caplog):
    rng = np.random.default_rng(3)
    rows = np.repeat(np.arange(1000, dtype=np.uint16), 5000)
    columns = rng.integers(0, 500, len(rows), np.uint16)
    values = rng.random(len(rows), np.float32) / 100
    monkeypatch.setattr(ordinal, "MAX_ITERATIONS", 1)
    tracemalloc.start()
    try:
        fit_ordinal(
            SparseFeatures(1000, rows, columns, values),
            rng.integers(0, 3, 1000),
            500,
            3,
            penalty=1,
        )
        assert tracemalloc.get_traced_memory()[1] < values.nbytes / 2
    finally:
        tracemalloc.stop()
    assert "ended after 1 steps" in caplog.text


def test_training_is_invariant_to_duplicates_and_row_order(frame):
    rows = [
        (seed, random_text(seed, 20) + " BUY!!" * (seed % 2), 1 - seed % 2)
        for seed in range(30)
    ]
    duplicates = [(100 + seed, *rows[0][1:]) for seed in range(20)]
    datasets = (
        frame(f"{DOCS_SCHEMA}, grade int", *data, partitions=3)
        for data in (rows, [*duplicates, *reversed(rows), *rows])
    )
    baseline_model, model_with_duplicates = (
        train_quality_model(labelled_df, labelled_df, grades=2)
        for labelled_df in datasets
    )
    assert np.array_equal(baseline_model.weights, model_with_duplicates.weights)


def test_sample_is_bounded_and_ignores_invalid_labels(frame):
    docs = frame(
        DOCS_SCHEMA, *((doc_id, "text") for doc_id in range(50)), (None, "text")
    )
    labels = frame(
        "doc_id long, grade int", (1, 2), (1, 0), (2, None), (None, 1), (99, 1)
    )
    assert_rows(
        sample_labelled_documents(docs, labels, labels.grade, 10, "doc_id", "text"),
        [(1, "text", 0)],
    )
    assert (
        sample_labelled_documents(
            docs, docs, docs.doc_id % 2, 10, "doc_id", "text"
        ).count()
        == 10
    )


def test_predicts_grades_for_unseen_and_edge_case_texts(frame):
    def make_text(seed, grade):
        words = random_text(seed, 60).split()
        num_uppercase = (60, 20, 0)[grade]
        return " ".join(
            [
                *(f"{word.upper()}!!" for word in words[:num_uppercase]),
                *words[num_uppercase:],
            ]
        )

    labelled_df = frame(
        f"{DOCS_SCHEMA}, grade int",
        *((seed, make_text(seed, seed % 3), seed % 3) for seed in range(90)),
    )
    model = train_quality_model(labelled_df, labelled_df, grades=3)
    rows = [
        *((grade, make_text(500 + grade, grade)) for grade in range(3)),
        (0, None),
        (0, " \n"),
    ]
    rows += [(2, random_text(7, 200_000))] * 2
    docs = frame(
        "grade int, text string, kept string", *((*row, "mine") for row in rows)
    )
    graded_df = grade_documents(docs, model, min_grade=2)
    assert_rows(
        graded_df.selectExpr("grade", "round(expected_grade)", "kept"),
        [(g, float(g), g == 2) for g, _ in rows],
    )
    assert grade_documents(docs.limit(0), model).isEmpty()

    untrained_model = train_quality_model(labelled_df, labelled_df.limit(0), grades=3)
    (row,) = grade_documents(frame(DOCS_SCHEMA, (1, "word")), untrained_model).collect()
    assert row.tail_probability == pytest.approx(2 / 3, abs=0.01) and row.kept


@pytest.fixture(scope="module")
def toxicity_model(frame):
    rows = [
        (n, f"{random_text(n, 80)} {INSULTS[n % 3] * (n % 4 == 0)}", int(n % 4 == 0))
        for n in range(400)
    ]
    labelled_df = frame(
        f"{DOCS_SCHEMA}, toxic int", *rows, (400, None, None), partitions=3
    )
    return train_toxicity_model(labelled_df, labelled_df)


def test_restores_obfuscated_words_and_preserves_plain_text(toxicity_model):
    plain_texts = ["", "in 2024, 3 + 4 = 7!", "no, not at all!!", "a b", "日本語 🚀"]
    restored = toxicity_model.characters.restore(
        pa.array([*OBFUSCATED_INSULTS, *plain_texts])
    ).texts()
    assert restored.to_pylist() == [*OBFUSCATED_INSULTS.values(), *plain_texts]


@pytest.mark.parametrize("separator", ["  ", "/", ". ", "\N{ZERO WIDTH SPACE}"])
def test_joins_letters_across_separators(toxicity_model, separator):
    restored = toxicity_model.characters.restore(
        pa.array([separator.join(insult) for insult in INSULTS])
    )
    assert restored.texts().to_pylist() == INSULTS


@pytest.mark.parametrize(
    "inside, between", [(".", " "), (" ", "  "), ("  ", " "), ("/", ". ")]
)
def test_different_separator_marks_word_boundary(toxicity_model, inside, between):
    restored = toxicity_model.characters.restore(
        pa.array([between.join(map(inside.join, INSULTS))])
    )
    assert restored.texts().to_pylist() == [between.join(INSULTS)]


def test_preserves_digits_in_names_unless_near_obfuscation_in_same_text(toxicity_model):
    texts = ["1d10t", "mp3 covid19 1st and 3rd 10km", "l0ser", "idio7", "l0ser idio7"]
    restored = toxicity_model.characters.restore(pa.array(texts)).texts()
    assert restored.to_pylist() == ["idiot", texts[1], "loser", "idio7", "loser idiot"]


def test_lexicon_word_matches_in_spaced_letters_but_not_inside_plain_word(
    toxicity_model,
):
    concatenated = [
        f"{random_text(seed, 3)}{insult}{random_text(-seed, 3)}".replace(" ", "")
        for seed, insult in enumerate(INSULTS, 903)
    ]
    scores = toxicity_model.score(
        pa.array(
            [*concatenated, *map(" ".join, concatenated), " ".join(random_text(910, 6))]
        )
    )
    assert (scores.to_numpy() >= 0.5).tolist() == [False] * 3 + [True] * 3 + [False]


def test_long_ambiguous_span_matches_reference_viterbi():
    rng = np.random.default_rng(1)
    alphabet_size = deobfuscation.SYMBOLS
    model = deobfuscation.CharacterModel(rng.exponential(3, alphabet_size**3))
    letters = "".join(rng.choice(list("abcdefgh"), 1000))
    # A space between single letters is either dropped or decoded as a word boundary. Two separators end the text.
    paths = {(0, 0): (0.0, "")}
    for character in " ".join(letters) + "\n\n":
        symbol = int(deobfuscation.SYMBOL_OF[ord(character)])
        next_paths = dict(paths) if character == " " else {}
        for (first, second), (cost, text) in paths.items():
            cost += model.surprise[
                (first * alphabet_size + second) * alphabet_size + symbol
            ]
            candidate = (
                cost + deobfuscation.CHAIN_WORD_BREAK_PENALTY * (character == " "),
                text + character,
            )
            next_paths[second, symbol] = min(
                candidate, next_paths.get((second, symbol), candidate)
            )
        paths = next_paths
    assert model.restore(pa.array([" ".join(letters)])).texts().to_pylist() == [
        min(paths.values())[1].rstrip()
    ]


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    alphabet_size = deobfuscation.SYMBOLS
    model = deobfuscation.CharacterModel(rng.exponential(3, alphabet_size**3))
    symbols = rng.integers(0, 3, (60, 4))
    penalties = rng.exponential(2, (60, 4))
    penalties[:, 1:][rng.random((60, 3)) < 0.3] = np.inf
    starts = np.array([0, 1, 4, *range(10, 60, 5)])
    contexts = rng.integers(0, alphabet_size**2, 13)

    def path_cost(start, state, path):
        total = 0
        for position, candidate in enumerate(path, start):
            total += penalties[position, candidate]
            if candidate != deobfuscation.DROPPED:
                total += model.surprise[
                    state * alphabet_size + symbols[position, candidate]
                ]
                state = (
                    state * alphabet_size + symbols[position, candidate]
                ) % alphabet_size**2
        return total

    best_path = model.best_readings(symbols, penalties, starts, contexts)
    for start, end, context in zip(starts, [*starts[1:], 60], contexts):
        min_cost = min(
            path_cost(start, context, path)
            for path in product(range(4), repeat=end - start)
        )
        assert path_cost(start, context, best_path[start:end]) == pytest.approx(
            min_cost
        )


def test_detects_obfuscated_insults_and_handles_edge_cases(frame, toxicity_model):
    toxic = [
        *(
            f"{random_text(900, 30)} {obfuscated} {random_text(901, 30)}"
            for obfuscated in OBFUSCATED_INSULTS
        ),
        f"{'so ' * 400_000}STUPID",
    ]
    non_toxic = [
        None,
        "",
        random_text(902, 80),
        random_text(902, 80),
        "$" * 100_000 + "a",
    ]
    rows = [(int(text in toxic), text, "mine") for text in toxic + non_toxic]
    docs = frame("toxic int, text string, score string", *rows)
    scored_df = score_toxicity(docs, toxicity_model).selectExpr(
        "toxic", "predicted", "score BETWEEN 0 AND 1"
    )
    assert_rows(
        scored_df, [(1, 1, True)] * len(toxic) + [(0, 0, True)] * len(non_toxic)
    )
    assert score_toxicity(docs.limit(0), toxicity_model).isEmpty()


def test_toxicity_score_is_one_half_without_labels(frame):
    empty_df = frame(f"{DOCS_SCHEMA}, toxic int")
    scored_df = score_toxicity(
        frame(DOCS_SCHEMA, (1, "st00pid")), train_toxicity_model(empty_df, empty_df)
    )
    assert_rows(scored_df.select("score"), [(0.5,)])
