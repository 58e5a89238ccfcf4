"""Near-duplicate groups match a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spinmart.llm import near_duplicates, queries
from spinmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from spinmart.llm.shingles import Shingles
from spinmart.llm.texts import Texts
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    read_corpus,
    with_conflicting_columns,
)

RESULT_COLUMNS = "n_shingles", "component_id", "kept"


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def test_min_max_signatures_are_unbiased_and_bands_are_independent():
    texts = [
        make_numbered_words(1000 * pair + shift, 1000 * pair + shift + 90)
        for shift in (0, 10)
        for pair in range(1000)
    ]
    left, right = np.split(
        Shingles(Texts.of(pa.array(texts)), 1).min_max_signatures(64), 2
    )
    matches = left == right
    assert (
        matches[:, :64].mean() == pytest.approx(0.8, abs=0.01) == matches[:, 64:].mean()
    )
    assert matches.mean(axis=1).var() < 1.15 * 0.8 * 0.2 / 128
    n_matching_bands = matches.reshape(-1, 32, 4).all(axis=2).sum(axis=1)
    assert (
        n_matching_bands.mean() == pytest.approx(32 * 0.8**4, rel=0.03)
        and n_matching_bands.min() >= 3
    )


def test_transitive_chains_threshold_ties_and_short_texts_match_brute_force(
    spark, no_broadcast
):
    chain = [make_numbered_words(start, start + 100) for start in range(0, 300, 9)]
    at_threshold = [
        make_numbered_words(1000, 1053),
        make_numbered_words(1000, 1043),
        make_numbered_words(2000, 2053),
        make_numbered_words(2000, 2042),
    ]
    variants = [
        replace_random_words(generate_text("cloud", 150), n, n % 7)
        for n in range(1, 60)
        if n % 7
    ]
    texts = (
        chain
        + at_threshold
        + variants
        + EDGE_CASE_TEXTS * 2
        + ["a b", "A\nb", "a b c", "É", "é"]
    )
    random.Random(0).shuffle(texts)
    corpus = list(enumerate(texts, -5))
    result = find_near_duplicates(documents(spark, corpus), SimilarityConfig(width=4))
    assert collect_by_doc_id(
        result, *RESULT_COLUMNS
    ) == plain.find_near_duplicate_groups(corpus, 4)


def test_large_groups_and_hot_passages_avoid_quadratic_comparisons(spark, monkeypatch):
    near_duplicate_texts = [
        replace_random_words(generate_text("group", 200), n, 1 + n % 2)
        for n in range(600)
    ]
    shared_passage_texts = [
        f"{generate_text('passage', 100)} {generate_text(n, 20 + n % 30)}"
        for n in range(600)
    ]
    corpus = list(
        enumerate(
            shared_passage_texts
            + near_duplicate_texts
            + [f"{shared_passage_texts[300]} more"]
            + [generate_text("copy", 50)] * 600
        )
    )
    pair_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    assert collect_by_doc_id(
        find_near_duplicates(documents(spark, corpus)), *RESULT_COLUMNS
    ) == plain.find_near_duplicate_groups(corpus, 5)
    assert sum(pair_counts) < 10 * len(corpus)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, no_broadcast):
    text = generate_text("stay", 100)
    corpus = [(3, text)] * 1000 + [
        (None, text),
        (5, f"{text} again"),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(documents(spark, corpus)).selectExpr(
        "*", "map('a', 1) AS tags"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_by_doc_id(
        deduplicated, "text"
    ) == {3: (text,), 8: (None,), 9: (None,)}


def test_query_matches_brute_force_on_stored_documents(spark, small_folder):
    expected = plain.find_near_duplicate_groups(read_corpus(small_folder), 4)
    assert (
        collect_by_doc_id(
            queries.near_duplicate_groups(spark, small_folder), *RESULT_COLUMNS
        )
        == expected
    )
