"""Shared classifier utilities: sparse features, bounded sampling of labelled documents, and gradient descent.

Feature extraction and inference run in Spark tasks. Only training, on the bounded sample, runs on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, struct, xxhash64

from spinmart.llm import arrays
from spinmart.llm.documents import checkpoint_to_storage

# Spark SQL type of a sparse feature vector column.
FEATURES = "struct<indices: array<int>, values: array<float>>"


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` holds the entries ``offsets[i]:offsets[i + 1]`` of ``indices`` and ``values``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def count_hashes(
        cls, row_indices: np.ndarray, hashes: np.ndarray, n_rows: int, bits: int
    ) -> SparseRows:
        """Count each row's terms in ``2 ** bits`` hash buckets, given every term's row index and 64-bit hash."""
        flat_indices, counts = np.unique(
            row_indices << bits | (hashes >> 64 - bits).view(np.int64),
            return_counts=True,
        )
        offsets = np.searchsorted(flat_indices, np.arange(n_rows + 1) << bits)
        return cls(
            offsets,
            (flat_indices & 2**bits - 1).astype(np.int32),
            counts.astype(np.float32),
        )

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> SparseRows:
        indices, values = column.combine_chunks().flatten()
        return cls(
            arrays.list_offsets(indices),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.Array:
        fields = [
            arrays.list_array(self.offsets, field)
            for field in (self.indices, self.values)
        ]
        return pa.StructArray.from_arrays(fields, ["indices", "values"])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = arrays.expand_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            arrays.lengths_to_offsets(lengths),
            self.indices[entry_indices],
            self.values[entry_indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a weight vector."""
        return np.bincount(
            arrays.segment_ids(self.offsets),
            self.values * weights[self.indices],
            len(self),
        )

    def weighted_sum(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(
            self.indices,
            self.values * np.repeat(row_weights, np.diff(self.offsets)),
            n_features,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    return (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )


def sample_labels_by_class(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Take a stratified sample of the ``clean_labels`` output for ``docs``, selected by a hash of the id.

    Each class contributes at most half of ``max_rows``. The ``weight`` column restores the true class proportions.
    """
    matched_labels = checkpoint_to_storage(
        labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_counts = dict(matched_labels.groupBy("label").count().collect())
    max_per_class = max_rows // 2
    sample_fraction = sum(
        min(count, max_per_class) for count in class_counts.values()
    ) / max(sum(class_counts.values()), 1)

    def sample_class(label: int) -> DataFrame:
        sample = (
            matched_labels.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_per_class)
        )
        return sample.withColumn(
            "weight",
            lit(sample_fraction * max(class_counts.get(label, 0) / max_per_class, 1.0)),
        )

    return checkpoint_to_storage(sample_class(0).union(sample_class(1)))


def join_documents(examples: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``docs`` onto a bounded set of ``examples``, keeping the first row in sort order for each ``doc_id``."""
    content = struct(*[name for name in docs.columns if name != "doc_id"])
    joined_df = docs.select("doc_id", content.alias("content")).join(
        broadcast(examples), "doc_id"
    )
    return (
        joined_df.groupBy(examples.columns)
        .agg(F.min("content").alias("content"))
        .select(*examples.columns, "content.*")
    )


def fit_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    n_rows: int,
    *,
    rates: Sequence[float],
    sparsity: Sequence[float],
    n_steps: int,
    batch_size: int = 256,
) -> None:
    """Fit ``parameters`` in place with Adam. ``gradient_fn`` returns their gradients for a mini-batch of row indices.

    Each array has its own learning rate, which decays linearly to 0, and its own L1 penalty, applied by
    soft thresholding.
    """
    rng = np.random.default_rng(0)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    states = list(zip(parameters, first_moments, second_moments, rates, sparsity))
    for step in range(1, n_steps + 1):
        batch = rng.choice(n_rows, min(n_rows, batch_size), replace=False)
        for (param, first_moment, second_moment, rate, l1), gradient in zip(
            states, gradient_fn(batch)
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_size = (
                rate
                * (1 - (step - 1) / n_steps)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            param -= step_size * first_moment / (1 - 0.9**step)
            param -= np.clip(param, -step_size * l1, step_size * l1)
