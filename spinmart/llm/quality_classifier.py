"""A quality classifier that learns from unlabelled documents too, by co-training (Blum and Mitchell 1998).

Two logistic regressions see separate views of a document. The *text* view has its words and their endings.
The *page* view has only what is known without reading: metadata columns, size, line length and how well it
compresses. In each round both score all unlabelled documents, and each hands documents of which it is sure
to the other. In the end each view is calibrated on labels that were held back, and the two are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, when, xxhash64

from spinmart.llm import arrays
from spinmart.llm.documents import checkpoint_to_storage, with_text_columns
from spinmart.llm.learning import (
    FEATURES,
    SparseRows,
    clean_labels,
    fit_adam,
    join_documents,
    sample_labels_by_class,
    sigmoid,
)
from spinmart.llm.texts import Texts, Words
from spinmart.operators.joins import skew_join

# Number of feature-hashing bits for each view.
VIEW_HASH_BITS = {"text": 16, "page": 14}

# One in this many labelled documents is held out for calibration.
_CALIBRATION_SHARE = 5

# Pseudo-labels get a lower sample weight than ground-truth labels.
_PSEUDO_LABEL_WEIGHT = 0.3


def _extract_text_features(texts: Texts) -> SparseRows:
    """Return sqrt(term count / word count) for words, their two-byte suffixes and consecutive word repeats."""
    words = Words(texts)
    doc_indices = arrays.segment_ids(words.offsets)
    hashes = words.hashes()
    suffix_hashes = ~texts.hashes(np.maximum(words.starts, words.ends - 2), words.ends)
    repeat_doc_indices = doc_indices[
        ~arrays.changes(hashes) & ~arrays.changes(doc_indices)
    ]
    terms = np.concatenate(
        [hashes, suffix_hashes, np.zeros(len(repeat_doc_indices), np.uint64)]
    )
    counts = SparseRows.count_hashes(
        np.concatenate([doc_indices, doc_indices, repeat_doc_indices]),
        terms,
        len(texts),
        VIEW_HASH_BITS["text"],
    )
    n_words = np.repeat(words.counts(), np.diff(counts.offsets)).astype(np.float32)
    return replace(counts, values=np.sqrt(counts.values / n_words))


def _extract_page_features(texts: Texts, metadata: pa.Array) -> SparseRows:
    """Return hashed features for the metadata values and for bucketed size, line length and compression ratio."""
    sizes = texts.sizes() + 1
    compressed_sizes = np.array(
        [len(zlib.compress(text, 1)) for text in texts.to_arrow().to_pylist()]
    )
    size_bucket = np.floor(np.log2(sizes))
    compression_bucket = np.floor(8 * np.log2(sizes / compressed_sizes))
    line_length_bucket = np.floor(
        np.log2(sizes / (texts.count(texts.is_any_of(b"\n")) + 1))
    )
    buckets = np.column_stack(
        [
            size_bucket,
            line_length_bucket,
            compression_bucket // 4,
            64 * compression_bucket + size_bucket,
        ]
    ).astype(np.int64)
    features = np.column_stack(
        [metadata.flatten().to_numpy().reshape(len(texts), -1), buckets]
    )
    hashes = arrays.mix64(
        arrays.mix64(features.view(np.uint64))
        + np.arange(features.shape[1], dtype=np.uint64)
    )
    doc_indices = np.repeat(np.arange(len(texts)), features.shape[1])
    return SparseRows.count_hashes(
        doc_indices, hashes.ravel(), len(texts), VIEW_HASH_BITS["page"]
    )


def _extract_view_features(texts: Texts, metadata: pa.Array) -> list[SparseRows]:
    return [_extract_text_features(texts), _extract_page_features(texts, metadata)]


def _metadata_hashes(metadata: Sequence[str]) -> Column:
    return array(*[xxhash64(name) for name in metadata]).cast("array<long>")


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: SparseRows) -> np.ndarray:
        return features.times(self.weights) + self.bias


def _fit_logistic_model(
    features: SparseRows, labels: np.ndarray, sample_weights: np.ndarray, hash_bits: int
) -> LogisticModel:
    """Fit a logistic regression on the rows with a non-zero sample weight."""
    train_indices = np.flatnonzero(sample_weights)
    weights = np.zeros(2**hash_bits, np.float32)
    bias = np.log([(sample_weights @ labels + 1) / (sample_weights @ (1 - labels) + 1)])

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        batch = train_indices[batch]
        batch_features = features.take(batch)
        errors = (
            (sigmoid(batch_features.times(weights) + bias) - labels[batch])
            * sample_weights[batch]
            / len(batch)
        )
        return [
            batch_features.weighted_sum(errors, len(weights))
            + 0.1 / len(train_indices) * weights,
            errors.sum(keepdims=True),
        ]

    if len(train_indices):
        fit_adam(
            [weights, bias],
            compute_gradients,
            len(train_indices),
            rates=[0.2, 0.05],
            sparsity=[0.01 / len(train_indices), 0],
            n_steps=200,
        )
    return LogisticModel(weights, float(bias[0]))


def _fit_calibration(
    inputs: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_coefs: Sequence[float],
) -> np.ndarray:
    """Return the slopes and intercept of a small logistic regression, L2-regularized towards ``prior_coefs``."""
    inputs = np.column_stack([inputs, np.ones(len(labels))])
    prior_coefs = np.array(prior_coefs)
    l2_penalty = 4 * np.eye(len(prior_coefs))
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    hessian_bound = inputs.T @ (inputs * sample_weights[:, None]) / 4 + l2_penalty
    coefs = prior_coefs.copy()
    for _ in range(500):
        gradient = inputs.T @ (
            (sigmoid(inputs @ coefs) - labels) * sample_weights
        ) + l2_penalty @ (coefs - prior_coefs)
        coefs -= np.linalg.solve(hessian_bound, gradient)
    return coefs


@dataclass(frozen=True)
class QualityModel:
    """The calibrated per-view models, with the slopes and intercept that blend their log-odds."""

    metadata: Sequence[str]
    views: Sequence[LogisticModel]
    blend: np.ndarray
    n_pseudo_labels: Sequence[int]
    """Number of pseudo-labels each view received from the other."""

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each view's probability that a document is high quality, the blended ``score`` and a ``kept`` flag.

        Null or empty texts are scored from their metadata, where null is treated as a regular value. See the
        package docstring for other edge cases.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            [(view.weights, view.bias) for view in self.views]
        )
        slopes = self.blend[:-1]
        intercept = self.blend[-1]

        def predict_probabilities(texts: Texts, metadata: pa.Array) -> list[np.ndarray]:
            log_odds = [
                LogisticModel(*params).log_odds(features)
                for params, features in zip(
                    broadcast_params.value, _extract_view_features(texts, metadata)
                )
            ]
            return [*map(sigmoid, log_odds), sigmoid(slopes @ log_odds + intercept)]

        schema = "text_score double, page_score double, score double"
        scored = with_text_columns(
            docs, predict_probabilities, schema, _metadata_hashes(self.metadata)
        )
        return scored.withColumn("kept", col("score") >= threshold)


def _fit(examples: pa.Table, metadata: Sequence[str]) -> QualityModel:
    """Fit each view on the examples assigned to it by ``learner``, then calibrate it on the held-out examples."""
    labels = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    learner = examples["learner"].to_numpy()
    held_out = np.flatnonzero(learner == "none")
    views, log_odds = [], []
    for name, hash_bits in VIEW_HASH_BITS.items():
        features = SparseRows.from_arrow(examples[name])
        uncalibrated = _fit_logistic_model(
            features,
            labels,
            sample_weights * np.isin(learner, [name, "both"]),
            hash_bits,
        )
        features = features.take(held_out)
        slope, intercept = _fit_calibration(
            uncalibrated.log_odds(features),
            labels[held_out],
            sample_weights[held_out],
            [1.0, 0.0],
        )
        views.append(
            LogisticModel(
                uncalibrated.weights * np.float32(slope),
                uncalibrated.bias * slope + intercept,
            )
        )
        log_odds.append(views[-1].log_odds(features))

    # If the views were independent, their log-odds would add up, with the class prior counted only once.
    ground_truth_weights = sample_weights * ~np.isin(learner, list(VIEW_HASH_BITS))
    prior = np.log(
        (ground_truth_weights @ labels + 1) / (ground_truth_weights @ (1 - labels) + 1)
    )
    blend = _fit_calibration(
        np.column_stack(log_odds),
        labels[held_out],
        sample_weights[held_out],
        [1.0, 1.0, -prior],
    )
    return QualityModel(
        metadata,
        views,
        blend,
        [int((learner == name).sum()) for name in VIEW_HASH_BITS],
    )


def _collect_features(
    examples: DataFrame, docs: DataFrame, metadata: Sequence[str]
) -> pa.Table:
    """Collect a bounded set of examples to the driver, with the features of both views."""
    joined = join_documents(
        examples,
        docs.select("doc_id", "text", _metadata_hashes(metadata).alias("page")),
    )
    schema = ", ".join(f"{name} {FEATURES}" for name in VIEW_HASH_BITS)
    featurized = with_text_columns(
        joined,
        lambda *batch: [
            features.to_arrow() for features in _extract_view_features(*batch)
        ],
        schema,
        joined["page"],
    )
    return featurized.toArrow().sort_by(
        [("doc_id", "ascending"), ("learner", "ascending")]
    )


def _select_pseudo_labels(
    scores: DataFrame, confidence: float, quotas: dict[int, int], seed: int
) -> DataFrame:
    """Sample high-confidence distinct texts per view and class, unless the other view disagrees at least as strongly."""
    pseudo_labels = []
    for teacher, learner in zip(VIEW_HASH_BITS, reversed(VIEW_HASH_BITS)):
        for label, quota in quotas.items():
            teacher_prob, learner_prob = (
                1 - F.abs(col(f"{view}_score") - label) for view in (teacher, learner)
            )
            candidates = scores.filter(
                (teacher_prob >= confidence) & (teacher_prob > 1 - learner_prob)
            )
            sampled = candidates.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
                quota
            )
            label_fields = {
                "label": float(label),
                "weight": _PSEUDO_LABEL_WEIGHT,
                "learner": learner,
            }
            pseudo_labels.append(
                sampled.select(
                    "doc_id",
                    *[lit(value).alias(name) for name, value in label_fields.items()],
                )
            )
    return reduce(DataFrame.union, pseudo_labels)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    metadata: Sequence[str] = ("lang", "source"),
    max_labelled: int = 6000,
    n_rounds: int = 2,
    pseudo_labels_per_round: int = 1000,
    confidence: float = 0.9,
) -> QualityModel:
    """Co-train a quality model on ``docs``, a subset of which ``labels`` marks as good (1) or bad (0).

    Training uses at most ``max_labelled`` labelled documents, and each round adds up to ``pseudo_labels_per_round``
    more, sampled from all unlabelled documents. Null and conflicting labels are ignored, and duplicate rows count
    once. With no labels every score is 0.5; with labels from a single class, every document is assigned that class.
    """
    labels = checkpoint_to_storage(clean_labels(labels, label))
    is_held_out = pmod(F.hash("doc_id"), lit(_CALIBRATION_SHARE)) == 0
    sample = sample_labels_by_class(docs, labels, max_labelled)
    examples = _collect_features(
        sample.withColumn("learner", when(is_held_out, "none").otherwise("both")),
        docs,
        metadata,
    )
    model = _fit(examples, metadata)
    if len(pc.unique(examples["label"])) < 2:
        return model

    # Sample pseudo-labels in the true class proportions so that they do not shift the prior.
    n_per_view = pseudo_labels_per_round // len(VIEW_HASH_BITS)
    n_positive = int(
        n_per_view * np.average(examples["label"], weights=examples["weight"])
    )
    for seed in range(n_rounds):
        scores = model.score(docs).groupBy(xxhash64("text"), "text_score", "page_score")
        scores = checkpoint_to_storage(
            scores.agg(F.min("doc_id").alias("doc_id")).select(
                "doc_id", "text_score", "page_score"
            )
        )
        labelled_ids = labels.select("doc_id").union(
            docs.sparkSession.createDataFrame(examples.select(["doc_id"]))
        )
        unlabelled = checkpoint_to_storage(
            skew_join(scores.dropna(), labelled_ids, ["doc_id"], "left_anti")
        )
        pseudo_labels = _select_pseudo_labels(
            unlabelled, confidence, {0: n_per_view - n_positive, 1: n_positive}, seed
        )
        examples = pa.concat_tables(
            [examples, _collect_features(pseudo_labels, docs, metadata)],
            promote_options="default",
        )
        model = _fit(examples, metadata)
    return model
