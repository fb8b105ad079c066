"""Cumulative-link (proportional odds) regression on sparse features, with training set sampling."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_id, as_text
from marketlake.llm.texts import map_text_batches

log = logging.getLogger(__name__)

# The sample is collected one partition at a time and multiplied in blocks to avoid holding two copies in memory.
SAMPLE_PARTS = 16
BLOCK_ENTRIES = 1 << 18
MAX_ITERATIONS = 150
LBFGS_HISTORY_SIZE = 10
RELATIVE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse feature matrix in coordinate (COO) format, with one row per text and entries sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, count: int, rows: np.ndarray, columns: np.ndarray
    ) -> SparseFeatures:
        """Build a matrix by counting the occurrences of each (row, column) pair."""
        cells, occurrences = np.unique(rows << 32 | columns, return_counts=True)
        return cls(
            count, cells >> 32, cells & 0xFFFFFFFF, occurrences.astype(np.float64)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        return self._sums(self.rows, self.count, weights, self.columns)

    def transposed_times(self, weights: np.ndarray, num_features: int) -> np.ndarray:
        """Compute the transposed matrix-vector product ``X.T @ weights``."""
        return self._sums(self.columns, num_features, weights, self.rows)

    def packed(self, entry_dtype: np.dtype) -> pa.Array:
        """Serialize each row to bytes as a sequence of (``column``, ``value``) records."""
        entries = np.rec.fromarrays([self.columns, self.values], entry_dtype)
        offsets = np.searchsorted(self.rows, np.arange(self.count + 1))
        return pa.array(
            [entries[start:end].tobytes() for start, end in pairwise(offsets)],
            pa.binary(),
        )

    def _sums(
        self,
        group_ids: np.ndarray,
        count: int,
        weights: np.ndarray,
        weight_indices: np.ndarray,
    ) -> np.ndarray:
        sums = np.zeros(count)
        for start in range(0, len(self.values), BLOCK_ENTRIES):
            block = slice(start, start + BLOCK_ENTRIES)
            sums += np.bincount(
                group_ids[block],
                weights.take(weight_indices[block]) * self.values[block],
                count,
            )
        return sums


@dataclass(frozen=True)
class OrdinalModel:
    """Model with weights shared by all grades and increasing thresholds: P(grade > k) = sigmoid(score - threshold k)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return one row per text containing P(grade >= 1), P(grade >= 2), and so on."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    grade: Column,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``id``, ``grade`` and ``text`` for at most ``max_examples`` labelled ids, sampled by id hash.

    Labels with a null id or grade are ignored. If an id has multiple grades, the lowest is used.
    """
    valid_labels = labels.select(
        as_id(id_column).alias("id"), grade.cast("int").alias("grade")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.min("grade").alias("grade"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        as_id(id_column).alias("id"), as_text(text_column).alias("text")
    )
    return texts.join(F.broadcast(sampled_labels), "id")


def fit_on_sample(
    sample: DataFrame,
    featurize: Callable[[pa.Array], SparseFeatures],
    num_features: int,
    grades: int,
    penalty: float,
) -> OrdinalModel:
    """Featurize the output of :func:`sample_labelled_documents` on the executors and fit a model to it.

    Examples are deduplicated by text and grade.
    """
    entry_dtype = np.dtype(
        [("column", np.min_scalar_type(num_features)), ("value", np.float32)]
    )
    features = map_text_batches(
        lambda texts: featurize(texts).packed(entry_dtype), "binary", F.col("text")
    )
    examples = sample.select(
        F.xxhash64("text").alias("text_hash"), "grade", features.alias("features")
    )
    deduplicated = examples.repartition(SAMPLE_PARTS, "text_hash").dropDuplicates(
        ["text_hash", "grade"]
    )
    matrix, labels = _collect_examples(deduplicated, entry_dtype)
    return fit_ordinal(matrix, labels, num_features, grades, penalty)


def fit_ordinal(
    features: SparseFeatures,
    labels: np.ndarray,
    num_features: int,
    grades: int,
    penalty: float,
) -> OrdinalModel:
    """Fit an L2-regularized ordinal regression model to ``labels`` in the range 0 to ``grades - 1``.

    The loss is the negative log-likelihood plus ``penalty / 2`` times the sum of squared weights.

    One all-zero pseudo-example is added per grade. This keeps the thresholds finite and distinct when a
    grade never occurs, and makes all grades equally likely when the training set is empty.
    """
    if grades < 2 or ((labels < 0) | (labels >= grades)).any():
        raise ValueError(
            f"grades must be whole numbers from 0 to {grades - 1}, and there must be two or more"
        )
    labels = np.concatenate([labels, np.arange(grades)])

    def unpack_model(parameters: np.ndarray) -> OrdinalModel:
        first_threshold = parameters[num_features]
        log_gaps = parameters[num_features + 1 :]
        return OrdinalModel(
            parameters[:num_features],
            np.cumsum([first_threshold, *np.exp(log_gaps.clip(-20, 20))]),
        )

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_model(parameters)
        scores = np.concatenate([features.times(model.weights), np.zeros(grades)])
        cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        lower = cutpoints[labels] - scores
        upper = cutpoints[labels + 1] - scores
        gap_factor = -np.expm1(cutpoints[labels] - cutpoints[labels + 1])
        loss = (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        ).sum()
        grad_lower = _sigmoid(lower) + (1 / gap_factor - 1)
        grad_upper = -_sigmoid(-upper) - (1 / gap_factor - 1)
        grad_weights = features.transposed_times(
            -(grad_lower + grad_upper), num_features
        )
        grad_cutpoints = (
            np.bincount(labels, grad_lower, grades + 1)
            + np.bincount(labels + 1, grad_upper)
        )[1:-1]
        grad_threshold_params = np.cumsum(grad_cutpoints[::-1])[::-1] * np.concatenate(
            [[1], np.diff(model.thresholds)]
        )
        gradient = np.concatenate(
            [grad_weights + penalty * model.weights, grad_threshold_params]
        )
        return loss + penalty / 2 * model.weights @ model.weights, gradient

    return unpack_model(
        _minimize_lbfgs(compute_loss_and_gradient, np.zeros(num_features + grades - 1))
    )


def _collect_examples(
    examples: DataFrame, entry_dtype: np.dtype
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect the features and grades of a bounded sample to the driver in a deterministic order."""
    buffer, lengths, grades = bytearray(), [], []
    for example in examples.sortWithinPartitions(
        "text_hash", "grade"
    ).toLocalIterator():
        buffer += example.features
        lengths.append(len(example.features) // entry_dtype.itemsize)
        grades.append(example.grade)
    count = len(grades)
    entries = np.frombuffer(buffer, entry_dtype)
    rows = np.repeat(np.arange(count, dtype=np.min_scalar_type(count)), lengths)
    return SparseFeatures(count, rows, entries["column"], entries["value"]), np.array(
        grades, np.int64
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search, starting from ``point``."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 1e-12:
            history.append((step, grad_delta))
        improvement, point, (loss, gradient) = loss - trial[0], point + step, trial
        if improvement <= RELATIVE_TOLERANCE * loss:
            return point
    log.warning(
        "the fit ended after %d steps, while its loss of %.6g still fell by %.2g",
        MAX_ITERATIONS,
        loss,
        improvement,
    )
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
