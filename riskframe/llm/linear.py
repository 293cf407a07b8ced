"""Logistic regression on a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import quote_identifier
from riskframe.llm.steps import hash_sample, store

_LBFGS_HISTORY_SIZE = 20
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A linear model of log-odds."""

    weights: np.ndarray
    bias: float

    def margins(self, features: "np.ndarray | SparseRows") -> np.ndarray:
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports left and right multiplication by a vector."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` labelled documents, collecting the 0/1 ``label_columns`` into a ``labels`` array.

    A label that is null or conflicts across rows of ``labels`` is set to -1 (unknown). Ids are sampled
    before any text is read to avoid shuffling the corpus. The result is deduplicated by ``doc_id``.
    """
    values = [F.col(quote_identifier(name)).cast("int") for name in label_columns]
    consistent_labels = [
        F.when(F.min(value) == F.max(value), F.min(value)) for value in values
    ]
    label_array = F.array(
        *(F.when(label.isin(0, 1), label).otherwise(-1) for label in consistent_labels)
    )
    labels_by_id = (
        labels.groupBy("doc_id")
        .agg(label_array.alias("labels"))
        .filter(F.array_max("labels") >= 0)
    )
    sample = store(
        hash_sample(
            labels_by_id.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
            sample_size,
        )
    )
    non_key_columns = [name for name in docs.columns if name != "doc_id"]
    deduplicated = (
        sample.lookup(docs, ["doc_id"])
        .groupBy("doc_id")
        .agg(F.min(F.struct(*non_key_columns, "labels")).alias("row"))
    )
    return deduplicated.select("doc_id", "row.*")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    ridge: float,
) -> LinearModel:
    """Fit an L2-regularised logistic regression to the rows in ``train_mask`` using L-BFGS.

    The objective is the log loss plus ``ridge`` / 2 times the sum of squared weights. A pseudo-count of 0.5
    per class, with all-zero features, keeps the bias finite when a class is missing.
    """

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = features @ weights + bias
        errors = train_mask * (sigmoid(margins) - labels)
        loss = (
            train_mask @ (np.logaddexp(0, margins) - labels * margins)
            + np.logaddexp(0, bias)
            - bias / 2
        )
        gradient = np.append(
            errors @ features + ridge * weights, errors.sum() + sigmoid(bias) - 0.5
        )
        return loss + ridge * weights @ weights / 2, gradient

    params = np.zeros(features.shape[1] + 1)
    loss, gradient = compute_loss_and_gradient(params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := compute_loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, loss_decrease = params + step, loss - trial[0]
        loss, gradient = trial
        if loss_decrease <= _TOLERANCE * loss:
            break
    return LinearModel(params[:-1], float(params[-1]))


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``gradient``, using recent (step, gradient delta) pairs."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
