"""Byte- and word-level exact deduplication match a brute-force sliding-window search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinmart.llm import arrays, queries, suffix_dedup
from spinmart.llm.passages import PassageBlock, WindowConfig, split_into_passages
from spinmart.llm.substring_dedup import (
    ReferenceIndex,
    copied_windows,
    greedy_factors,
    remove_copied_passages,
)
from spinmart.llm.suffix_dedup import (
    add_and_remove_repeated_bytes,
    remove_repeated_bytes,
)
from spinmart.llm.suffix_index import SuffixIndex, merge_scan
from spinmart.llm.suffixes import suffix_array
from spinmart.llm.texts import Bytes, Texts, Words
from tests.llm import plain
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_overlapping_corpus,
    generate_text,
    read_corpus,
)
from tests.support import get_physical_plan

BYTE_RESULT_COLUMNS = "n_bytes", "n_removed", "size(removed)", "kept_bytes"


def make_block(*texts: str) -> PassageBlock:
    return PassageBlock(Words(Texts.of(pa.array(texts))), np.arange(len(texts)))


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 2**31 - 2]), max_size=60), st.integers(1, 70))
def test_suffixes_are_sorted_to_the_given_depth(symbols, depth):
    order, ranks = suffix_array(np.array(symbols, np.int64), depth)
    prefixes = [tuple(symbols[start : start + depth]) for start in range(len(symbols))]
    assert [prefixes[start] for start in order] == sorted(prefixes)
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefix) + 1 for prefix in prefixes
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("ab"), min_size=1, max_size=20).map(" ".join),
        min_size=1,
    ),
    st.integers(1, 6),
)
def test_copied_windows_match_brute_force(texts, width):
    windows_by_text = [plain.windows(text.split(), width) for text in texts]
    expected = [
        any(window in earlier for earlier in windows_by_text[:i])
        for i, windows in enumerate(windows_by_text)
        for window in windows
    ]
    assert copied_windows(make_block(*texts), width).tolist() == expected


def test_finds_match_spanning_short_greedy_factors():
    block = make_block("a b c", "b c d e", "a b c d e")
    factors = greedy_factors(ReferenceIndex(block), block.tokens.offsets[2:])
    assert [int(lengths[0]) for _, lengths in factors] == [3, 2]
    assert copied_windows(block, 4).tolist() == [False, False, True]


@pytest.mark.parametrize(
    ("width", "n_batches", "max_block_passages"),
    [(100, 1, 2000), (100, 5, 2), (7, 2, 30)],
)
def test_byte_dedup_matches_brute_force(
    spark, no_broadcast, width, n_batches, max_block_passages
):
    corpus = generate_overlapping_corpus(width + n_batches, 80)
    result = remove_repeated_bytes(
        documents(spark, corpus), width, n_batches, max_block_passages
    )
    assert collect_by_doc_id(
        result, *BYTE_RESULT_COLUMNS
    ) == plain.remove_duplicate_byte_spans(corpus, width)


@pytest.mark.parametrize(
    ("width", "max_block_passages"), [(50, 2000), (50, 2), (3, 30)]
)
def test_word_dedup_matches_brute_force(spark, no_broadcast, width, max_block_passages):
    corpus = generate_overlapping_corpus(width + max_block_passages, 120)
    result = remove_copied_passages(documents(spark, corpus), width, max_block_passages)
    actual = collect_by_doc_id(result, "n_words", "n_removed", "kept_text")
    actual = {
        doc_id: (*counts, " ".join(plain.words(text)))
        for doc_id, (*counts, text) in actual.items()
    }
    assert actual == plain.remove_duplicate_word_spans(corpus, width)


def test_min_length_is_inclusive_and_matches_do_not_cross_documents(spark):
    text = generate_text("edge", 200)
    corpus = [
        (1, text),
        (2, f"<{text[10:109]}>"),
        (3, f"<{text[200:300]}>"),
        (4, text[400:460]),
        (5, text[460:520]),
    ]
    removed = collect_by_doc_id(
        remove_repeated_bytes(documents(spark, corpus), n_batches=1), "removed"
    )
    assert removed == {1: ([],), 2: ([],), 3: ([(1, 101)],), 4: ([],), 5: ([],)}


@pytest.mark.parametrize(
    "remove",
    [lambda docs: remove_repeated_bytes(docs, n_batches=2), remove_copied_passages],
)
def test_duplicate_rows_keep_their_text_and_null_id_sorts_last(spark, remove):
    text = generate_text("twice", 70)
    rows = remove(documents(spark, [(None, text), (7, text), (7, text)])).collect()
    assert sorted((row.n_removed > 0, row.doc_id) for row in rows) == [
        (False, 7),
        (False, 7),
        (True, None),
    ]


def test_persistent_index_merges_equal_sized_levels_and_survives_reopening(
    spark, tmp_path
):
    corpus = sorted(generate_overlapping_corpus(3, 50), key=lambda row: row[0])
    actual, level_sizes = {}, []
    for start in range(0, len(corpus), 15):
        index = SuffixIndex(spark, str(tmp_path / "the index"), n_shards=3)
        batch = documents(spark, corpus[start : start + 15])
        indexed_docs = documents(spark, corpus[:start])
        actual |= collect_by_doc_id(
            add_and_remove_repeated_bytes(index, batch, indexed_docs),
            *BYTE_RESULT_COLUMNS,
        )
        level_sizes.append([level.n_batches for level in index.levels])
    assert actual == plain.remove_duplicate_byte_spans(corpus, 100)
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    plan = get_physical_plan(merge_scan(*map(index.read_level, index.levels)))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_merge_scan_finds_matches_in_both_levels_without_duplicating_hot_keys(spark):
    shared_text = generate_text("shared", 40)
    hot_text = generate_text("hot", 40)
    index = SuffixIndex(spark, n_shards=2)
    index.add(
        documents(
            spark, [(1, shared_text), *[(doc_id, hot_text) for doc_id in range(2, 20)]]
        ).repartition(4)
    )
    index.add(documents(spark, [(20, shared_text), (21, hot_text)]))
    matches = (
        merge_scan(*map(index.read_level, index.levels)).select("id", "first").collect()
    )
    assert {row.id for row in matches} == {1, 20, 21}
    assert len(matches) == len(set(matches))


def test_suffix_sort_skips_passages_that_share_only_a_window_prefix(monkeypatch):
    input_sizes = []

    def suffix_array_spy(symbols, depth):
        input_sizes.append(len(symbols))
        return suffix_array(symbols, depth)

    monkeypatch.setattr(suffix_dedup, "suffix_array", suffix_array_spy)
    block = PassageBlock(
        Bytes(Texts.of(pa.array(["1abcd2", "34ab56", "7abcd8"]))), np.arange(3)
    )
    assert np.flatnonzero(suffix_dedup._flag_duplicate_suffixes(block, 4)).tolist() == [
        7
    ]
    assert input_sizes == [12]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 30), min_size=2, max_size=2).map(sorted)))
def test_coverage_mask_and_slices_handle_unsorted_ranges(ranges):
    text, (starts, ends) = bytes(range(30)), np.array(ranges, np.int64).reshape(-1, 2).T
    assert arrays.covered(starts, ends, 30).tolist() == [
        any(a <= i < b for a, b in ranges) for i in range(30)
    ]
    assert Texts.of(pa.array([text])).slices(starts, ends).to_arrow().to_pylist() == [
        text[a:b] for a, b in ranges
    ]


def test_periodic_text_and_hot_passages_do_not_bloat_the_index(spark):
    periodic_passages = split_into_passages(
        documents(spark, [(1, "a" * 50_000), (2, "round and " * 5000)]),
        WindowConfig(Bytes, 100),
    )
    assert periodic_passages.count() <= 10
    duplicate_docs = documents(
        spark, [(doc_id, generate_text("hot", 100)) for doc_id in range(300)]
    ).coalesce(1)
    assert (
        split_into_passages(duplicate_docs, WindowConfig(Bytes, 100))
        .filter("leads")
        .count()
        < 40
    )


def test_queries_match_brute_force_on_stored_documents(spark, small_folder):
    corpus = read_corpus(small_folder)

    def hash_kept_text(results: dict) -> dict:
        return {
            doc_id: (*counts, plain.sha256(kept_text))
            for doc_id, (*counts, kept_text) in results.items()
        }

    byte_results = collect_by_doc_id(
        queries.suffix_array_dedup(spark, small_folder),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert byte_results == hash_kept_text(
        plain.remove_duplicate_byte_spans(corpus, 100)
    )
    word_results = collect_by_doc_id(
        queries.substring_dedup(spark, small_folder),
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    assert word_results == hash_kept_text(plain.remove_duplicate_word_spans(corpus, 50))
