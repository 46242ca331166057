"""Shared training utilities for the small classifiers: bounded sampling and gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import materialize
from demandcast.errors import SchemaError
from demandcast.models.descent import AdamOptimizer
from demandcast.settings import TrainingSettings, require_positive

# A label column with higher cardinality than this is assumed to be a mistake.
MAX_CLASSES = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample: the number of whole texts and their total bytes."""

    texts: int = 6000
    bytes: int = 16 << 20

    def __post_init__(self) -> None:
        require_positive(texts=self.texts, bytes=self.bytes)


def sample_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.StringArray, list]:
    """Return a stratified sample of distinct non-empty texts within ``limits``, and their labels.

    ``labels`` has columns (doc_id, label). Each label gets about the same share, provided it has
    enough texts. Sampling uses a hash of the text, so it is independent of partitioning and
    duplicates count once, under their maximum label. Null labels are excluded.
    """
    texts = docs.filter("text != ''").select(
        "doc_id", "text", F.xxhash64("text").alias("draw")
    )
    candidates = materialize(
        texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .join(labels.toDF("doc_id", "label").filter("label IS NOT NULL"), "doc_id")
        .groupBy("draw")
        .agg(F.max("size").alias("size"), F.max("label").alias("label"))
    )
    class_counts = candidates.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise SchemaError(f"the labels have more than {MAX_CLASSES} different values")
    if not class_counts:
        return pa.array([], pa.string()), []

    class_size = F.create_map(*(F.lit(value) for row in class_counts for value in row))[
        F.col("label")
    ]
    # Estimate each text's rank in its class. Pre-filtering avoids every task sending its top rows.
    approx_rank = F.shiftrightunsigned("draw", 1) / 2.0**63 * class_size
    prefiltered = candidates.filter(approx_rank <= 2 * limits.texts + 50)
    label_by_hash, remaining_bytes = {}, limits.bytes
    for text_hash, size, label in (
        prefiltered.orderBy(approx_rank, "draw").limit(limits.texts).collect()
    ):
        if size <= remaining_bytes:
            label_by_hash[text_hash], remaining_bytes = label, remaining_bytes - size
    sampled_hashes = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(label_by_hash, pa.int64())})
    )
    sample_df = (
        texts.select("draw", "text")
        .join(F.broadcast(sampled_hashes), "draw", "left_semi")
        .distinct()
    )
    sample = sample_df.toArrow().sort_by("draw")
    sampled_labels = [
        label_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()
    ]
    return sample["text"].cast(pa.string()).combine_chunks(), sampled_labels


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[
        [list[np.ndarray], np.random.Generator], Sequence[np.ndarray]
    ],
    steps: int,
    learning_rate: float,
    seed: int,
) -> list[np.ndarray]:
    """Run ``steps`` Adam updates from ``parameters``; ``gradient_fn`` samples its own mini-batch."""
    weights = np.concatenate([np.ravel(param) for param in parameters]).astype(
        np.float32
    )
    offsets = np.cumsum([np.size(param) for param in parameters])[:-1]
    views = [
        flat.reshape(np.shape(param))
        for flat, param in zip(np.split(weights, offsets), parameters)
    ]
    rng = np.random.default_rng(seed)

    def compute_flat_gradient(_: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.ravel(grad) for grad in gradient_fn(views, rng)], dtype="f4"
        )

    AdamOptimizer(TrainingSettings(batch_size=1, clip=5.0), learning_rate, rng).run(
        weights, steps, compute_flat_gradient
    )
    return views


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -60, 60)))
