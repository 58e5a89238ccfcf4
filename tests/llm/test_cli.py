"""Tests that each CLI command applies its transformation and writes a table that the next command can read."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from spinmart.llm.cli import main
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def written(tmp_path):
    def write_parquet(df) -> str:
        path = f"{tmp_path}/{uuid.uuid4().hex}"
        df.coalesce(2).write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, written):
    def run_command(command: str, df, *options: str):
        path = written(df)
        main([command, path, f"{path}-result", *options])
        return spark.read.parquet(f"{path}-result")

    return run_command


def test_extracted_text_round_trips_through_encode_and_decode(spark, run):
    html = "<nav><a href='/'>Home</a></nav><article><p>Tea &amp; cake for all.</p></article>"
    docs = run(
        "extract",
        spark.createDataFrame([(7, html), (8, None)], "page_id long, html string"),
    )
    decoded = run("decode", run("encode", docs).drop("text"))
    assert collect_by_doc_id(decoded, "text", "n_chars") == {
        7: ("Tea & cake for all.", 19),
        8: ("", 0),
    }


def test_rules_filter_documents_and_preserve_columns(spark, run):
    docs = with_conflicting_columns(
        documents(spark, [(1, generate_text(1, 80)), (2, "too short"), (3, None)])
    )
    filtered = run("rules", docs)
    assert filtered.columns == docs.columns and collect_by_doc_id(filtered, "kept") == {
        1: ("mine",)
    }


@pytest.mark.parametrize("command", ["classify", "detoxify"])
def test_classifiers_filter_labelled_and_unlabelled_documents_without_metadata(
    spark, run, written, command
):
    corpus = [
        (n, generate_text(n, 30, n_distinct=50) + " casino bonus" * 5 * (n % 2))
        for n in range(240)
    ]
    labels = spark.range(200).selectExpr(
        "id AS doc_id", "1 - id % 2 AS quality", "id % 2 AS toxic"
    )
    filtered = run(
        command,
        documents(spark, corpus).select("doc_id", "text"),
        "--labels",
        written(labels),
    )
    assert sorted(collect_by_doc_id(filtered)) == list(range(0, 240, 2))


def test_decontaminate_drops_documents_or_removes_spans(spark, run, written):
    docs = documents(spark, [(1, "So: two plus two?"), (2, "Three."), (3, None)])
    options = "--benchmark", written(
        spark.createDataFrame([(1, "Two plus two")], "item_id long, text string")
    )
    assert sorted(collect_by_doc_id(run("decontaminate", docs, *options))) == [2, 3]
    cleaned = run("decontaminate", docs, *options, "--cut")
    assert collect_by_doc_id(cleaned, "text", "n_chars") == {
        1: ("So: ?", 5),
        2: ("Three.", 6),
        3: (None, None),
    }


def test_passage_dedup_removes_duplicate_passages(spark, run):
    docs = documents(spark, [(1, "a b c d"), (2, "x a b c y"), (3, "b c d"), (4, None)])
    deduped = collect_by_doc_id(run("passage-dedup", docs, "--min-words", "3"), "text")
    assert deduped.pop(4) == (None,)
    assert {doc_id: text.split() for doc_id, (text,) in deduped.items()} == {
        1: list("abcd"),
        2: list("xy"),
        3: [],
    }


def test_byte_dedup_outputs_valid_utf8_when_span_splits_character(spark, run):
    # The two umlauts share their leading UTF-8 byte, so it is part of the duplicate span.
    docs = documents(spark, [(1, "0123456789ä!"), (2, "<0123456789ö>"), (3, None)])
    deduped = run("byte-dedup", docs, "--min-bytes", "10")
    assert collect_by_doc_id(deduped, "text", "n_chars") == {
        1: ("0123456789ä!", 12),
        2: ("<>", 2),
        3: (None, None),
    }


def test_mask_secrets_uses_owner_column_option(spark, run):
    # Both passwords are made up for the test.
    rows = [(n, "password=Zq81LmXw3p", f"team{n}") for n in range(6)] + [
        (9, "password=r4Tn0vKe7u", "team0")
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, team string")
    masked = collect_by_doc_id(
        run("mask-secrets", docs, "--owner-column", "team"), "text"
    )
    assert masked.pop(9) == ("password=[REDACTED]",) and set(masked.values()) == {
        ("password=Zq81LmXw3p",)
    }


def test_existing_output_is_not_overwritten(spark, written):
    input_path, output_path = (written(documents(spark, [(n, "text")])) for n in (1, 2))
    with pytest.raises(AnalysisException, match="already exists"):
        main(["encode", input_path, output_path])
    assert list(collect_by_doc_id(spark.read.parquet(output_path))) == [2]
