"""Quality metrics are exact, quantile sketches merge losslessly, and thresholds adapt to each group."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from spinmart.llm import queries, sketches
from spinmart.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from tests.llm import plain
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_overlapping_corpus,
    generate_text,
    read_corpus,
)
from tests.support import collect_sorted_rows


def test_metrics_match_reference_implementation(spark, no_broadcast):
    corpus = generate_overlapping_corpus(1, 60) + [
        (-100, "#*$%&|<> a\r\n#*$%&|<> a\r\n#*$%&|<> a"),
        (-101, "x " * 8),
        (-102, "x " * 9),
    ]
    actual = collect_by_doc_id(
        apply_quality_rules(documents(spark, corpus)),
        *METRIC_COLUMNS[:5],
        "base_failed",
        "kept AND base_failed"
    )
    assert actual == {
        doc_id: (*plain.compute_quality_metrics(text), False) for doc_id, text in corpus
    }


def test_sketches_merge_losslessly_and_quantiles_are_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(1000))
    df = spark.createDataFrame(
        pa.table({"all": np.zeros(4000), "part": np.arange(4000) % 7, "value": values})
    )
    merged = sketches.merge(sketches.sketch(df, ["all", "part"], "value"), ["all"])
    assert sorted(collect_sorted_rows(merged)) == sorted(
        collect_sorted_rows(sketches.sketch(df, ["all"], "value"))
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimated = (
        sketches.quantiles(merged, ["all"], probabilities)
        .select(*probabilities)
        .first()
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert list(estimated) == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


def test_outlier_thresholds_depend_on_language_and_source(spark):
    def generate_code_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", " && ", 30 + seed % 10)

    rows = [(n, generate_code_text(n), "en", "forum") for n in range(60)]
    rows += [(n, generate_text(n, 100), "en", "news") for n in range(100, 500)]
    rows += [(n, generate_code_text(n), "xx", None) for n in range(500, 560)]
    groups = [
        ("en", "forum"),
        ("en", "news"),
        ("en", "tiny"),
        ("xx", "tiny"),
        (None, "tiny"),
        ("xx", None),
    ]
    rows += [
        (1000 + n, generate_code_text(0), *group) for n, group in enumerate(groups)
    ]
    result = apply_quality_rules(
        spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string"
        )
    )
    rejected = collect_by_doc_id(result.filter(~col("kept")), "outliers")
    assert rejected == {
        1001: (["symbols"],),
        1002: (["symbols"],),
        1004: (["symbols"],),
    }


def test_query_computes_exact_metrics_and_rejects_low_quality_documents(
    spark, small_folder
):
    actual = collect_by_doc_id(
        queries.adaptive_quality_rules(spark, small_folder),
        *METRIC_COLUMNS[:5],
        "base_failed",
        "kept"
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        doc_id: plain.compute_quality_metrics(text)
        for doc_id, text in read_corpus(small_folder)
    }
    labels = read_corpus(small_folder, "labels")
    outcomes = [
        (is_high_quality, actual[doc_id][-1])
        for doc_id, is_high_quality in labels
        if not actual[doc_id][-2]
    ]
    assert (
        np.mean([is_kept for is_high_quality, is_kept in outcomes if is_high_quality])
        > 0.99
    )
    assert (
        np.mean(
            [is_kept for is_high_quality, is_kept in outcomes if not is_high_quality]
        )
        < 0.1
    )
