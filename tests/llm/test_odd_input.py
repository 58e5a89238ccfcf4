"""Every operator returns one well-defined result per input row, even with nulls, duplicates and extra columns."""

import pytest
from pyspark.sql.functions import col, lit, unhex, when

from spinmart.llm.decontamination import remove_contaminated_spans, find_contamination
from spinmart.llm.html_text import extract_main_text
from spinmart.llm.near_duplicates import find_near_duplicates
from spinmart.llm.quality_classifier import train_quality_model
from spinmart.llm.quality_rules import apply_quality_rules
from spinmart.llm.secrets import redact_secrets, scan_secrets
from spinmart.llm.substring_dedup import remove_copied_passages
from spinmart.llm.suffix_dedup import remove_repeated_bytes
from spinmart.llm.tokenization import Tokenizer
from spinmart.llm.toxicity import train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    corpus_to_arrow,
    with_conflicting_columns,
)

SHARED_TEXT = generate_text("shared", 80)


def labels(docs):
    rows = [
        (0, 0),
        (1, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (None, 1),
        (20, 1),
        (21, 1),
        (22, 1),
        (99, 7),
    ]
    return docs.sparkSession.createDataFrame(
        rows, "doc_id long, quality int"
    ).withColumn("toxic", col("quality"))


def benchmark(docs):
    items = [(1, SHARED_TEXT), (1, SHARED_TEXT), (None, "one"), (2, None), (3, "?!")]
    return docs.sparkSession.createDataFrame(corpus_to_arrow(items, "item_id"))


OPERATORS = {
    "quality rules": apply_quality_rules,
    "quality classifier": lambda docs: train_quality_model(
        docs, labels(docs), n_rounds=1
    ).score(docs),
    "secrets": lambda docs: redact_secrets(scan_secrets(docs)),
    "tokenization": lambda docs: Tokenizer(docs.sparkSession).encode(docs),
    "suffix dedup": lambda docs: remove_repeated_bytes(docs, n_batches=2),
    "toxicity": lambda docs: train_toxicity_model(docs, labels(docs)).score(docs),
    "near duplicates": find_near_duplicates,
    "substring dedup": remove_copied_passages,
    "html": lambda docs: extract_main_text(docs, html="text"),
    "decontamination": lambda docs: remove_contaminated_spans(
        find_contamination(docs, benchmark(docs))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_rows_produce_complete_results(spark, name):
    duplicate_id_rows = [(20, SHARED_TEXT)] * 3 + [
        (21, SHARED_TEXT),
        (21, "another text"),
        (None, SHARED_TEXT),
        (None, None),
        (None, None),
    ]
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (22, generate_text("long", 30_000) * 3),
        (23, "broken"),
    ]
    docs = documents(spark, corpus).withColumns(
        {
            "lang": when(col("doc_id") % 2 == 0, "en"),
            "source": when(col("doc_id") % 3 == 0, "web"),
            # Deliberately corrupted for the test: these bytes are not valid UTF-8.
            "text": when(
                col("doc_id") == 23, unhex(lit("80ff41c3")).cast("string")
            ).otherwise(col("text")),
        }
    )
    docs = with_conflicting_columns(docs)
    result = OPERATORS[name](docs)
    rows = result.withColumn("text", col("text").cast("binary")).collect()

    assert len(set(result.columns)) == len(result.columns) and set(docs.columns) <= set(
        result.columns
    )
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(doc_id) for doc_id, _ in corpus
    )
    assert all(
        row["odd.name"] == row["variant"] == row["key"] == "mine" for row in rows
    )
    added_columns = set(result.columns) - set(docs.columns)
    assert {
        (row.doc_id, column)
        for row in rows
        for column in added_columns
        if row[column] is None
    } <= {(None, "component_id")}
    first, *duplicates = [row for row in rows if row.doc_id == 20]
    assert duplicates == [first, first]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    assert OPERATORS[name](documents(spark, [])).collect() == []
