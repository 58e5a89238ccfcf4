"""Tests for benchmark decontamination by exact matching, ignoring case and punctuation."""

import numpy as np
import pyarrow as pa
import pytest

from spinmart.llm import queries
from spinmart.llm.decontamination import (
    WindowSet,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from spinmart.llm.texts import Texts, Words
from tests.llm import plain
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_overlapping_corpus,
    generate_text,
    read_corpus,
    corpus_to_arrow,
)
from tests.support import get_physical_plan


def benchmark(spark, items):
    return spark.createDataFrame(corpus_to_arrow(items, "item_id"))


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 1500])
def test_contamination_matches_brute_force_with_single_or_multiple_scans(
    spark, max_broadcast_bytes
):
    corpus = generate_overlapping_corpus(5, 80)
    items = [
        (n, text[40:300].upper().replace(" ", ", "))
        for n, (_, text) in enumerate(corpus[:12])
    ]
    items += [(100, items[0][1]), (20, "One!"), (21, "same line"), (21, "ab ab ab")]
    items += [(None, "nul byte"), (22, "--"), (23, None)]
    result = find_contamination(
        documents(spark, corpus), benchmark(spark, items), 10, max_broadcast_bytes
    )
    assert collect_by_doc_id(
        result, "n_words", "n_hit", "item_ids"
    ) == plain.compute_contamination(corpus, items, 10)
    assert "Exchange" not in get_physical_plan(result)


def test_item_exceeding_broadcast_limit_preserves_exact_windows(spark):
    words = generate_text("long item", 400).split()
    items = [
        (1, ", ".join(words)),
        (2, "round we go " * 900),
        (3, "far" + "." * 5000 + "apart"),
        (4, "-" * 5000),
    ]
    texts = [
        " ".join(words[start : start + n_words])
        for n_words in (9, 10)
        for start in range(len(words))
    ]
    corpus = list(
        enumerate([*texts, "we go round " * 4, "round we go", "so far apart", "far"])
    )
    result = find_contamination(
        documents(spark, corpus), benchmark(spark, items), max_broadcast_bytes=2500
    )
    assert collect_by_doc_id(
        result, "n_words", "n_hit", "item_ids"
    ) == plain.compute_contamination(corpus, items, 10)


def test_hash_collision_is_not_a_match():
    item_words, doc_words = (
        Words(Texts.of(pa.array([content]))) for content in ("a b c", "x y a b")
    )
    windows = WindowSet.of(item_words, item_words.windows(2), 2)
    match_starts, _ = windows.find(
        doc_words, np.tile(item_words.hashes()[:2], 2), item_words.texts
    )
    assert match_starts.tolist() == [2]


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(
        spark,
        [(1, "Äh: What is TWO, plus two? Four."), (2, "What is three?"), (3, None)],
    )
    result = find_contamination(docs, benchmark(spark, [(7, "what is two plus two")]))
    assert collect_by_doc_id(remove_contaminated_spans(result), "text") == {
        1: ("Äh: ? Four.",),
        2: ("What is three?",),
        3: (None,),
    }
    assert set(collect_by_doc_id(drop_contaminated(result))) == {2, 3}


def test_empty_benchmark_matches_nothing_and_oversized_word_raises(spark):
    docs = documents(spark, [(1, "some words")])
    assert collect_by_doc_id(
        find_contamination(docs, benchmark(spark, [])), "n_words", "contaminated"
    ) == {1: (2, False)}
    with pytest.raises(ValueError, match="single benchmark item"):
        find_contamination(
            docs, benchmark(spark, [(1, "x" * 100)]), max_broadcast_bytes=50
        )


def test_contamination_query_matches_brute_force_on_small_dataset(spark, small_folder):
    expected = plain.compute_contamination(
        read_corpus(small_folder), read_corpus(small_folder, "benchmark"), 10
    )
    result = queries.benchmark_contamination(spark, small_folder)
    assert collect_by_doc_id(result, *result.columns[1:]) == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            plain.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in expected.items()
    }
