"""Shared training utilities for the text classifiers: the holdout split, bounded sampling, and an optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import whole
from hearthbook.llm.columns import text_or_empty
from hearthbook.workspace import materialized


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set excluded from training. Rows with a null id are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Texts are selected in order of their id hash and are never truncated."""

    rows: int = 20_000
    text_bytes: int = 32 * 2**20
    lines: int = 250_000


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of texts that are not held out, with their binary labels from `label_col` of `labels`.

    Null ids and labels other than 0 or 1 are ignored. Rows are deduplicated by id, keeping the maximum label and text.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & ~held_out() & F.col(label_col).isin(0, 1)
    )
    ranked_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
        .withColumn("rank", F.xxhash64("doc_id"))
    )
    sampled_labels = F.broadcast(ranked_labels.orderBy("rank").limit(limits.rows))
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    with materialized(
        labelled_docs.groupBy("rank", "label").agg(F.max("text").alias("text"))
    ) as sample:
        n_bytes = F.octet_length("text")
        n_lines = F.regexp_count("text", F.lit("\n")) + 1
        eligible_docs = sample.filter(
            (n_bytes <= limits.text_bytes) & (n_lines <= limits.lines)
        )
        size_stats = (
            eligible_docs.select("rank", n_bytes, n_lines).toArrow().sort_by("rank")
        )
        ranks, byte_counts, line_counts = (
            column.to_numpy().astype(np.int64) for column in size_stats.columns
        )
        selected_ranks = ranks[
            (np.cumsum(byte_counts) <= limits.text_bytes)
            & (np.cumsum(line_counts) <= limits.lines)
        ]
        rows = (
            eligible_docs.filter(
                F.col("rank") <= int(selected_ranks[-1] if len(selected_ranks) else 0)
            )
            .toArrow()
            .sort_by("rank")
        )
    return whole(rows["text"]), rows["label"].to_numpy().astype(float)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize a convex function using L-BFGS with backtracking line search. `loss_fn` returns (loss, gradient)."""
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = loss_fn(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * gradient @ direction:
                break
        if loss - new_loss <= 1e-7 * max(abs(loss), 1):
            break
        history.append((step_size * direction, new_gradient - gradient))
        params = params + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (the L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        gradient = gradient + step * (alpha - grad_diff @ gradient / (step @ grad_diff))
    return gradient
