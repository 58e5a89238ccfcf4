"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from spinmart.llm import queries, toxicity
from spinmart.llm.learning import clean_labels, sample_labels_by_class
from spinmart.llm.quality_classifier import train_quality_model
from spinmart.llm.toxicity import train_toxicity_model
from tests.llm.corpora import collect_by_doc_id, documents, generate_text, read_corpus


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_labels_df(spark, label_column: str, labels: dict[int, int]):
    return spark.createDataFrame(
        list(labels.items()), f"doc_id long, {label_column} int"
    )


def compute_positive_rates(
    predictions: dict[int, tuple], labels: dict[int, int]
) -> list[float]:
    """Return the mean prediction for classes 0 and 1 (the false and true positive rates for binary predictions)."""
    return [
        np.mean(
            [predictions[doc_id][0] for doc_id in labels if labels[doc_id] == label]
        )
        for label in (0, 1)
    ]


def test_stratified_sample_is_capped_and_weighted_to_class_proportions(spark):
    rows = [(n, int(n < 30)) for n in range(1200)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
    ]
    labels = clean_labels(
        spark.createDataFrame(rows, "doc_id long, toxic int"), "toxic"
    )
    sample = sample_labels_by_class(
        spark.range(1000).toDF("doc_id"), labels, 100
    ).toPandas()
    assert (
        sample.label.value_counts().to_dict() == {0: 50, 1: 29}
        and sample.doc_id.max() < 1000
    )
    assert np.average(sample.label, weights=sample.weight) == pytest.approx(29 / 999)


def test_quality_model_accuracy_on_held_out_documents(spark, large_folder):
    true_labels = {
        doc_id: quality
        for doc_id, quality in read_corpus(large_folder, "labels")
        if is_held_out(doc_id)
    }
    fpr, tpr = compute_positive_rates(
        collect_by_doc_id(
            queries.cotrained_quality_scores(spark, large_folder), "kept"
        ),
        true_labels,
    )
    assert fpr < 0.05 and tpr > 0.99


def test_cotraining_learns_words_absent_from_labelled_documents(spark):
    def make_text(n: int) -> str:
        spam = "casino bonus " if n < 200 else "pills cheap "
        return (
            generate_text(n, 40, n_distinct=300)
            if n % 2
            else f"{generate_text(n, 30, n_distinct=300)} {spam * 5}"
        )

    docs = documents(spark, [(n, make_text(n)) for n in range(1000)])
    docs = docs.withColumn(
        "source", when(col("doc_id") % 2 == 1, "library").otherwise("farm")
    )
    labels = make_labels_df(spark, "quality", {n: n % 2 for n in range(200)})
    test_docs = documents(spark, [(n, make_text(n)) for n in range(2000, 2100)])
    baseline, cotrained = (
        train_quality_model(docs, labels, n_rounds=n_rounds) for n_rounds in (0, 1)
    )
    true_labels = {n: n % 2 for n in range(2000, 2100)}
    assert baseline.n_pseudo_labels == [0, 0] and min(cotrained.n_pseudo_labels) > 100
    assert (
        compute_positive_rates(
            collect_by_doc_id(baseline.score(test_docs), "text_score"), true_labels
        )[0]
        > 0.5
    )
    spam_score, clean_score = compute_positive_rates(
        collect_by_doc_id(cotrained.score(test_docs), "text_score"), true_labels
    )
    assert spam_score < 0.1 and clean_score > 0.9


def test_empty_labels_default_to_kept_and_non_toxic(spark):
    docs = documents(spark, [(1, generate_text(1, 30)), (2, None)])
    quality_scores = train_quality_model(
        docs, make_labels_df(spark, "quality", {})
    ).score(docs)
    assert collect_by_doc_id(quality_scores, "score", "kept") == {
        1: (0.5, True),
        2: (0.5, True),
    }
    toxicity_scores = train_toxicity_model(
        docs, make_labels_df(spark, "toxic", {})
    ).score(docs)
    assert collect_by_doc_id(toxicity_scores, "predicted") == {1: (0,), 2: (0,)}


def test_toxicity_model_accuracy_on_held_out_documents(spark, large_folder):
    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, large_folder), "predicted", "score", "held_out"
    )
    for doc_id, (predicted, score, held_out) in predictions.items():
        assert (
            0 <= score <= 1
            and predicted == (score >= 0.3)
            and held_out == is_held_out(doc_id)
        )
    labels = read_corpus(large_folder, "labels", "doc_id", "toxic")
    fpr, tpr = compute_positive_rates(
        predictions, {doc_id: toxic for doc_id, toxic in labels if is_held_out(doc_id)}
    )
    assert fpr < 0.01 and tpr > 0.9


def test_held_out_labels_and_metadata_do_not_change_toxicity_scores(
    spark, small_folder, tmp_path
):
    docs, labels = (
        queries.read_table(spark, small_folder, name)
        for name in ("documents", "labels")
    )
    docs = docs.withColumns({"lang": lit("xx"), "source": lit("")})
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        collect_by_doc_id(queries.toxicity_scores(spark, str(folder)), "score")
        for folder in (small_folder, tmp_path)
    )
    assert before == after


def test_training_scans_full_text_but_collects_only_selected_terms(spark, monkeypatch):
    # The made-up toxic term is the last word of each toxic document, so truncation would miss it.
    docs = documents(
        spark, [(n, generate_text(n, 3000) + " twiggy" * (n % 2)) for n in range(20)]
    )
    labels = {n: n % 2 for n in range(20)}
    term_counts = []
    original_fit = toxicity._fit

    def fit_spy(examples, *args):
        term_counts.extend(len(row["indices"]) for row in examples["text"].to_pylist())
        return original_fit(examples, *args)

    monkeypatch.setattr(toxicity, "_fit", fit_spy)
    model = train_toxicity_model(
        docs,
        make_labels_df(spark, "toxic", labels),
        n_telling_terms=5,
        n_frequent_terms=10,
    )
    assert len(term_counts) == 20 and max(term_counts) <= 15
    assert compute_positive_rates(
        collect_by_doc_id(model.score(docs), "predicted"), labels
    ) == [0, 1]


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    # Fictional groups and slurs: each word is toxic with one group and harmless with the other.
    rng = random.Random(0)
    true_labels = {}
    corpus = []
    for doc_id in range(1500):
        group, word = rng.randrange(2), rng.randrange(2)
        corpus.append(
            (
                doc_id,
                f"{['elves', 'dwarves'][group]} {generate_text(doc_id, 15, 200)} {['twiggy', 'stony'][word]}",
            )
        )
        true_labels[doc_id] = int(group == word)
    docs = documents(spark, corpus)
    labels = make_labels_df(
        spark, "toxic", {doc_id: true_labels.pop(doc_id) for doc_id in range(1000)}
    )

    def compute_accuracy(n_factors: int) -> float:
        predictions = collect_by_doc_id(
            train_toxicity_model(docs, labels, n_factors=n_factors).score(docs, 0.5),
            "predicted",
        )
        return np.mean(
            [predictions[doc_id] == (toxic,) for doc_id, toxic in true_labels.items()]
        )

    assert compute_accuracy(0) < 0.65 and compute_accuracy(8) > 0.97
