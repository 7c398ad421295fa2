"""Size-bounded training samples, and the L-BFGS and Adam optimisers used to fit the models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.support.batches import MEGABYTE, to_valid_utf8
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.sources.scratch import ScratchDirectory

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 16 * MEGABYTE
NUM_FOLDS = 4
HELD_OUT_FOLD = 2


class LabelledSample(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold held out for evaluation (25% of ids). Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Collect up to ``max_rows`` untruncated texts, totalling at most ``max_bytes``, with their labels.

    Sampling is deterministic and approximately class-balanced, as far as class sizes allow. Null ids, null
    labels and empty texts are skipped. An id with multiple labels or texts is sampled at most once.
    """
    spark = docs.sparkSession
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(label_col).alias("label")
    ).dropna()
    with_class_counts = lookup_join(
        valid_labels, with_join_hint(valid_labels.groupBy("label").count()), ["label"]
    )
    # Each row's expected rank in a random permutation of its class.
    expected_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
    # Drop rows ranked too late to be sampled, so the data sent to the driver does not grow with the number of tasks.
    eligible = with_class_counts.where(expected_rank <= 2 * max_rows + 100)
    label_by_id = dict(
        eligible.orderBy(expected_rank, "doc_id", "label")
        .limit(max_rows)
        .select("doc_id", "label")
        .collect()
    )

    def filter_by_ids(df: DataFrame, ids: list[int]) -> DataFrame:
        return df.join(
            F.broadcast(create_literal_df(spark, zip(ids), "doc_id long")),
            "doc_id",
            "left_semi",
        )

    texts = filter_by_ids(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
        list(label_by_id),
    )
    texts = texts.groupBy("doc_id").agg(F.max(to_valid_utf8("text")).alias("text"))
    with ScratchDirectory(spark) as scratch:
        candidates = scratch.pin(texts.withColumn("size", F.octet_length("text")))
        size_by_id = dict(candidates.select("doc_id", "size").collect())
        selected_ids = []
        for doc_id in label_by_id:
            if 0 < size_by_id.get(doc_id, 0) <= max_bytes:
                selected_ids.append(doc_id)
                max_bytes -= size_by_id[doc_id]
        sample = filter_by_ids(candidates, selected_ids).toArrow().sort_by("doc_id")
    return LabelledSample(
        sample["text"].combine_chunks(),
        np.array([label_by_id[key] for key in sample["doc_id"].to_pylist()]),
    )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iter: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using limited-memory BFGS."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * abs(loss) or step @ gradient_delta <= 0:
            break
        history.append((step, gradient_delta))
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += step * (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction


class Adam:
    """Adam optimiser that updates named weight arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: Mapping[str, np.ndarray]):
        self._weights = weights
        self._mean = {name: np.zeros_like(array) for name, array in weights.items()}
        self._square = {name: np.zeros_like(array) for name, array in weights.items()}
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.001 * (gradient**2 - self._square[name])
            self._weights[name][...] -= (
                learning_rate * self._mean[name] / (np.sqrt(self._square[name]) + 1e-8)
            )
