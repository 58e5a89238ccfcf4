"""Each pipeline stage filters or transforms the full output of the previous stage."""

from pyspark.sql.functions import lit

import corpus_pipeline
from spinmart.llm.documents import checkpoint_to_storage
from spinmart.llm.queries import read_table
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_corpus,
    with_conflicting_columns,
)


def run_stages(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, folder))
        yield docs


def make_unlabelled_dataset(spark, small_folder, tmp_path) -> str:
    read_table(spark, small_folder, "labels").limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, small_folder, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_the_previous_stage_output(spark, small_folder):
    docs = read_table(spark, small_folder, "documents")
    *stage_outputs, encoded = run_stages(spark, docs, small_folder)
    assert all(df.schema == docs.schema for df in stage_outputs)
    quality_filtered, deduplicated, decontaminated, redacted = (
        {doc_id: text for doc_id, (text,) in collect_by_doc_id(df, "text").items()}
        for df in stage_outputs
    )

    labels = read_corpus(small_folder, "labels")
    assert (
        sum((doc_id in quality_filtered) != label for doc_id, label in labels)
        <= len(labels) // 100
    )
    groups = plain.find_near_duplicate_groups(list(quality_filtered.items()), 5)
    assert (
        deduplicated
        == {
            doc_id: text
            for doc_id, text in quality_filtered.items()
            if groups[doc_id][2]
        }
        != quality_filtered
    )
    contamination = plain.compute_contamination(
        list(deduplicated.items()), read_corpus(small_folder, "benchmark"), 10
    )
    assert (
        decontaminated
        == {
            doc_id: text
            for doc_id, text in deduplicated.items()
            if not contamination[doc_id][1]
        }
        != deduplicated
    )
    changed_ids = {
        doc_id
        for doc_id in decontaminated
        if redacted[doc_id] != decontaminated[doc_id]
    }
    assert (
        changed_ids
        == {
            doc_id
            for doc_id, text in decontaminated.items()
            if plain.base_secrets(text)
        }
        != set()
    )
    assert not any(map(plain.base_secrets, redacted.values()))
    assert collect_by_doc_id(encoded, "n_chars", "round_trip") == {
        doc_id: (len(text), True) for doc_id, text in redacted.items()
    }


def test_preserves_edge_case_rows_and_conflicting_columns(
    spark, no_broadcast, small_folder, tmp_path
):
    # The password is a dummy test value.
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "password: q7Lm2xVt9z")] * 2,
        (None, generate_text("long", 50_000)),
    ]
    docs = documents(spark, corpus).withColumns(
        {name: lit(None).cast("string") for name in ("lang", "source")}
    )
    docs = with_conflicting_columns(docs)
    *_, redacted, encoded = run_stages(
        spark, docs, make_unlabelled_dataset(spark, small_folder, tmp_path)
    )
    expected = docs.filter("doc_id IS DISTINCT FROM 4").replace(
        "password: q7Lm2xVt9z", "password: [REDACTED]", "text"
    )
    assert redacted.columns == docs.columns
    assert sorted(redacted.collect(), key=str) == sorted(
        set(expected.collect()), key=str
    )
    assert encoded.filter("round_trip").count() == redacted.count()


def test_pipeline_handles_empty_input(spark, small_folder, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(
        spark, make_unlabelled_dataset(spark, small_folder, tmp_path)
    )
    assert "token_ids" in result.columns and result.isEmpty()
