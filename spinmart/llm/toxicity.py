"""Toxicity scores from a factorization machine over hashed terms (Rendle 2010).

Each term has a linear weight and a latent vector, and every pair of terms in a text adds the dot product of their
vectors. This captures terms that are harmless alone but toxic together, such as a group's name and a rude word.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log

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
from spinmart.llm.texts import NOT_ALPHANUMERIC, Texts, Words

_HASH_BITS = 24

# Word prefixes of these lengths are also terms, so that inflections of a word share parameters.
_STEM_BYTES = (4, 6)

# Critical value of the G-test for independence between a term and the label, at p = 0.01.
_CHI_SQUARED_THRESHOLD = 6.63


def _count_hashed_terms(texts: Texts) -> SparseRows:
    words = Words(texts.lower(), NOT_ALPHANUMERIC)
    word_to_doc = arrays.segment_ids(words.offsets)
    doc_indices = [word_to_doc]
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        doc_indices.append(word_to_doc[long_words])
        hashes.append(
            ~words.texts.hashes(
                words.starts[long_words], words.starts[long_words] + size
            )
        )
    return SparseRows.count_hashes(
        np.concatenate(doc_indices), np.concatenate(hashes), len(texts), _HASH_BITS
    )


def _select_vocabulary(
    sample: DataFrame, labels: np.ndarray, n_predictive: int, n_frequent: int
) -> np.ndarray:
    """Select the most predictive terms by G-test, plus the most frequent, which may be predictive in interactions."""
    terms = with_text_columns(
        sample,
        lambda texts: [_count_hashed_terms(texts).to_arrow()],
        f"text {FEATURES}",
    )
    by_term = terms.select("label", explode("text.indices").alias("term")).groupBy(
        "term"
    )
    counts = checkpoint_to_storage(
        by_term.agg(count("*").alias("n_with"), F.sum("label").alias("n_toxic"))
    )
    doc_freq = col("n_with")
    n_toxic = col("n_toxic")
    g_statistic = lit(0.0)
    total_toxic = float(labels.sum())
    toxic_rate = float(labels.mean())
    for group_size, group_toxic in (
        (doc_freq, n_toxic),
        (len(labels) - doc_freq, total_toxic - n_toxic),
    ):
        for observed, class_rate in (
            (group_toxic, toxic_rate),
            (group_size - group_toxic, 1 - toxic_rate),
        ):
            g_statistic += (
                2 * observed * log((observed + 1e-9) / (group_size * class_rate + 1e-9))
            )
    predictive = (
        counts.filter(g_statistic >= _CHI_SQUARED_THRESHOLD)
        .orderBy(g_statistic.desc(), "term")
        .limit(n_predictive)
    )
    frequent = counts.orderBy(doc_freq.desc(), "term").limit(n_frequent)
    return np.unique(predictive.union(frequent).toArrow()["term"].to_numpy())


def _map_to_vocabulary(rows: SparseRows, vocabulary: np.ndarray) -> SparseRows:
    """Convert rows to binary features indexed by vocabulary position, dropping out-of-vocabulary terms."""
    in_vocabulary = np.isin(rows.indices, vocabulary, kind="table")
    indices = np.searchsorted(vocabulary, rows.indices[in_vocabulary])
    return SparseRows(
        arrays.lengths_to_offsets(arrays.segment_sums(in_vocabulary, rows.offsets)),
        indices,
        np.ones(len(indices), np.float32),
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """A toxicity classifier. ``weights`` and ``factors`` have one row per hashed term in ``vocabulary``."""

    vocabulary: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, texts: Texts) -> np.ndarray:
        """Return the log-odds that each text is toxic.

        Pairwise interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
        They are divided by the number of terms so that they grow no faster with text length than the linear part.
        """
        rows = _map_to_vocabulary(_count_hashed_terms(texts), self.vocabulary)
        interactions = sum(
            rows.times(factor) ** 2 for factor in self.factors.T
        ) - rows.times((self.factors**2).sum(axis=1))
        return (
            self.bias
            + rows.times(self.weights)
            + interactions / 2 / np.maximum(np.diff(rows.offsets), 1)
        )

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        features = np.zeros((len(rows), len(self.vocabulary)), np.float32)
        features[arrays.segment_ids(rows.offsets), rows.indices] = 1
        n_terms = np.maximum(np.diff(rows.offsets), 1).astype(np.float32)
        factor_sums = features @ self.factors
        interactions = (factor_sums**2).sum(axis=1) - features @ (
            self.factors**2
        ).sum(axis=1)
        log_odds = self.bias + features @ self.weights + interactions / 2 / n_terms
        errors = ((sigmoid(log_odds) - labels) * sample_weights / len(rows)).astype(
            np.float32
        )
        scaled_errors = errors / n_terms
        factor_grad = (
            features.T @ (scaled_errors[:, None] * factor_sums)
            - (scaled_errors @ features)[:, None] * self.factors
        )
        return [errors.sum(keepdims=True), errors @ features, factor_grad]

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, the probability that a text is toxic, and ``predicted``, which is 1 if ``score >= threshold``.

        The text is the only input. Null or empty text gets the same score as text with no in-vocabulary
        terms; see the package docstring for other edge cases.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(self))

        def predict_proba(texts: Texts) -> list[np.ndarray]:
            return [
                sigmoid(FactorizationMachine(*broadcast_model.value).log_odds(texts))
            ]

        scored = with_text_columns(docs, predict_proba, "score double")
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _prior_log_odds(examples: pa.Table) -> np.ndarray:
    targets = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    return np.log(
        [(sample_weights @ targets + 0.01) / (sample_weights @ (1 - targets) + 1)],
        dtype=np.float32,
    )


def _fit(
    examples: pa.Table, vocabulary: np.ndarray, n_factors: int, n_steps: int
) -> FactorizationMachine:
    """Fit a model to examples whose ``text`` has already been mapped to ``vocabulary`` indices."""
    rows = SparseRows.from_arrow(examples["text"])
    bias = _prior_log_odds(examples)
    targets = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    factors = (
        np.random.default_rng(0)
        .normal(0, 0.3, (len(vocabulary), n_factors))
        .astype(np.float32)
    )
    model = FactorizationMachine(
        vocabulary, bias, np.zeros(len(vocabulary), np.float32), factors
    )

    # Per-term L2 regularization: the less a term shifts the toxic rate on its own, the stronger its penalty.
    doc_freq, n_toxic = (
        rows.weighted_sum(row_weights, len(vocabulary))
        for row_weights in (np.ones(len(rows)), targets)
    )
    l2_penalties = (
        0.01
        / len(rows)
        / (np.abs(n_toxic - doc_freq * targets.mean()) / (doc_freq + 3) + 0.01) ** 4
    )

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        bias_grad, weight_grad, factor_grad = model.gradients(
            rows.take(batch), targets[batch], sample_weights[batch]
        )
        return [bias_grad, weight_grad + l2_penalties * model.weights, factor_grad]

    # Keep the factors sparse with an L1 penalty equivalent to misclassifying half an example.
    parameters = [model.bias, model.weights, model.factors]
    l1_penalties = [0, 0, 0.5 / len(rows)]
    fit_adam(
        parameters,
        compute_gradients,
        len(rows),
        rates=[0.1, 0.1, 0.05],
        sparsity=l1_penalties,
        n_steps=n_steps,
    )
    return model


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_labelled: int = 8000,
    n_factors: int = 8,
    n_telling_terms: int = 3000,
    n_frequent_terms: int = 500,
    n_steps: int = 500,
) -> FactorizationMachine:
    """Train a model on at most ``max_labelled`` of the documents that ``labels`` marks as toxic (1) or not (0).

    Term counting and feature selection run in Spark. Only the selected terms are collected to the driver for
    training: at most ``n_telling_terms + n_frequent_terms`` per document, regardless of its length.

    With ``n_factors=0`` the model is a plain logistic regression. Null and conflicting labels are ignored, and
    duplicate rows count once. If either class is missing, the model predicts a constant score, which is near 0
    unless all labels are toxic.
    """
    sampled_labels = sample_labels_by_class(
        docs, clean_labels(labels, label), max_labelled
    )
    sample = checkpoint_to_storage(
        join_documents(sampled_labels, docs.select("doc_id", "text"))
    )
    label_table = sampled_labels.toArrow()
    targets = label_table["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        empty_vocabulary = np.zeros(0, np.int32)
        return FactorizationMachine(
            empty_vocabulary,
            _prior_log_odds(label_table),
            np.zeros(0),
            np.zeros((0, n_factors)),
        )

    vocabulary = _select_vocabulary(sample, targets, n_telling_terms, n_frequent_terms)
    features = with_text_columns(
        sample,
        lambda texts: [
            _map_to_vocabulary(_count_hashed_terms(texts), vocabulary).to_arrow()
        ],
        f"text {FEATURES}",
    )
    return _fit(features.toArrow().sort_by("doc_id"), vocabulary, n_factors, n_steps)
