"""Tests that compare the optimized search operators with brute-force, all-pairs reference implementations."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, permutations

import pytest

from spinmart.discovery.queries import approx_similar_listeners
from spinmart.operators import cooccurrence
from spinmart.operators.cooccurrence import find_frequent_itemsets, find_similar_items
from spinmart.operators.edit_distance import find_nearest_text
from spinmart.operators.minhash import find_similar_sets
from spinmart.operators.neighbours import find_nearest_places
from spinmart.quality.queries import rematch_misspelt_titles, rematch_normalized
from spinmart.statements import load_statement
from tests.support import columns, run_sql, collect_sorted_rows


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one) + len(other)
    return min(
        edits(one[1:], other) + 1,
        edits(one, other[1:]) + 1,
        edits(one[1:], other[1:]) + (one[0] != other[0]),
    )


def query_unmatched_and_catalogue_songs(data_dir):
    unmatched = run_sql(
        data_dir,
        f"SELECT artist_name, song, n_plays FROM ({load_statement('unmatched_songs')})",
    )
    catalogue = run_sql(
        data_dir, "SELECT DISTINCT artist_name, title, song_id FROM staging_songs"
    )
    return collect_sorted_rows(unmatched), [
        row for row in collect_sorted_rows(catalogue) if None not in row
    ]


def test_songs_are_rematched_by_normalized_artist_and_title(spark, any_folder):
    def normalize(*texts):
        return tuple(
            re.sub(" +", " ", unicodedata.normalize("NFC", text).lower()).strip(" ")
            for text in texts
        )

    unmatched, catalogue = query_unmatched_and_catalogue_songs(any_folder)
    ids_by_key = defaultdict(set)
    for artist, title, song_id in catalogue:
        ids_by_key[normalize(artist, title)].add(song_id)
    expected = [
        (*key, min(song_ids), len(song_ids), n_plays)
        for *key, n_plays in unmatched
        if (song_ids := ids_by_key[normalize(*key)])
    ]
    assert collect_sorted_rows(rematch_normalized(spark, any_folder)) == expected != []


def test_songs_are_rematched_by_title_edit_distance(spark, any_folder):
    unmatched, catalogue = query_unmatched_and_catalogue_songs(any_folder)
    expected = []
    for artist, song, n_plays in unmatched:
        artist_songs = [
            (song_id, title) for name, title, song_id in catalogue if name == artist
        ]
        candidates = [
            (edits(song, title), song_id, title)
            for song_id, title in artist_songs
            if abs(len(song) - len(title)) <= 2
        ]
        if candidates and min(candidates)[0] <= 2:
            n_edits, song_id, title = min(candidates)
            expected.append((artist, song, song_id, title, n_edits, n_plays))
    assert (
        collect_sorted_rows(rematch_misspelt_titles(spark, any_folder))
        == expected
        != []
    )


@pytest.mark.parametrize("crowded_above", [0, 2, 500])
def test_nearest_text_matches_brute_force_with_segment_and_deletion_blocking(
    spark, crowded_above
):
    rng = random.Random(1)

    def generate_keyed_texts(n):
        return sorted(
            {
                (
                    rng.randrange(6),
                    "".join(rng.choices("ab?é\U0001f3b5", k=rng.randrange(8))),
                )
                for _ in range(n)
            }
        )

    probes = generate_keyed_texts(400)
    entries = [
        (key, text, rng.randrange(20)) for key, text in generate_keyed_texts(200)
    ]
    expected = []
    for key, probe in probes:
        n_edits, entry_id, entry = min(
            (edits(probe, text), candidate_id, text)
            for entry_key, text, candidate_id in entries
            if entry_key == key
        )
        if n_edits <= 2:
            expected.append((key, probe, entry_id, entry, n_edits))
    actual_df = find_nearest_text(
        columns(spark, "key probe", probes),
        columns(spark, "key entry entry_id", entries),
        "key",
        2,
        crowded_above,
    )
    assert collect_sorted_rows(actual_df) == expected


def generate_skewed_baskets(n_large_baskets):
    rng = random.Random(n_large_baskets)
    baskets = [rng.sample(range(40), rng.randrange(1, 5)) for _ in range(120)]
    return baskets + [
        rng.sample(range(50), rng.randrange(20, 45)) for _ in range(n_large_baskets)
    ]


def make_basket_items_df(spark, baskets):
    return columns(
        spark,
        "basket item",
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
    )


def compute_top_three_similar(baskets):
    item_counts = Counter(item for items in baskets for item in items)
    candidates_by_item = defaultdict(list)
    for (item_a, item_b), n_shared in Counter(
        pair for items in baskets for pair in permutations(items, 2)
    ).items():
        if n_shared >= 2:
            candidates_by_item[item_a].append(
                (
                    -n_shared / (item_counts[item_a] + item_counts[item_b] - n_shared),
                    item_b,
                    n_shared,
                )
            )
    return sorted(
        (item_a, item_b, n_shared, -neg_jaccard, rank)
        for item_a, candidates in candidates_by_item.items()
        for rank, (neg_jaccard, item_b, n_shared) in enumerate(
            sorted(candidates)[:3], 1
        )
    )


@pytest.mark.parametrize("n_giants", [1, 3, 6])
def test_similar_items_match_brute_force_on_skewed_baskets(
    spark, no_broadcast, n_giants
):
    baskets = generate_skewed_baskets(n_giants)
    actual_df = find_similar_items(
        make_basket_items_df(spark, baskets), limit=3, min_shared=2, block_size=8
    )
    assert collect_sorted_rows(actual_df) == compute_top_three_similar(baskets)


def test_large_baskets_with_low_overlap_generate_few_candidate_pairs(
    spark, monkeypatch
):
    large_baskets = [[*range(100 * n, 100 * n + 103), -1, -2, -3] for n in range(50)]
    baskets = large_baskets + [[item] for item in range(5000)] * 2
    pair_counts = []
    original_tiled_pairs = cooccurrence.tiled_pairs

    def spy_tiled_pairs(*args):
        pairs_df = original_tiled_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(cooccurrence, "tiled_pairs", spy_tiled_pairs)
    basket_items_df = make_basket_items_df(spark, baskets)
    assert collect_sorted_rows(
        find_similar_items(basket_items_df, limit=3, min_shared=2, block_size=50)
    ) == compute_top_three_similar(baskets)
    itemsets_df = find_frequent_itemsets(
        basket_items_df, min_baskets=3, block_size=50
    ).drop("lift")
    assert collect_sorted_rows(itemsets_df) == [
        ([-3, -2], 50),
        ([-3, -2, -1], 50),
        ([-3, -1], 50),
        ([-2, -1], 50),
    ]
    assert sum(pair_counts) < sum(map(len, large_baskets)) / 10


@pytest.mark.parametrize("n_giants", [2, 5])
def test_frequent_itemsets_match_brute_force_on_skewed_baskets(spark, n_giants):
    baskets = generate_skewed_baskets(n_giants)
    counts = Counter(
        itemset
        for items in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(items), size)
    )
    actual_df = find_frequent_itemsets(
        make_basket_items_df(spark, baskets), min_baskets=3, block_size=8
    )
    assert collect_sorted_rows(actual_df.drop("lift")) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 3
    )


def test_nearest_places_in_dense_and_sparse_regions(spark, no_broadcast):
    rng = random.Random(2)
    clusters = [
        (48.0, 11.0, 0.00005),
        (48.0, 11.0, 0.01),
        (48.2, 11.0, 1.0),
        (0.0, 180.0, 0.3),
        (89.8, 0.0, 0.2),
    ]
    points = [
        (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lon, spread in clusters
        for _ in range(50)
    ]
    points += (
        [points[0]] * 10
        + [(89.99, float(lon)) for lon in range(-180, 180, 40)]
        + [(-60.0, -60.0)]
    )
    rng.shuffle(points)

    def haversine_metres(one, other):
        (lat1, lon1), (lat2, lon2) = (
            map(math.radians, point) for point in (one, other)
        )
        haversine = (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        )
        return math.floor(2 * 6_371_000 * math.asin(math.sqrt(haversine)) + 0.5)

    expected = []
    for point_id, point in enumerate(points):
        neighbours = sorted(
            (haversine_metres(point, other), other_id)
            for other_id, other in enumerate(points)
            if other_id != point_id
        )
        expected += [
            (point_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(neighbours[:3], 1)
            if distance <= 50_000
        ]
    places_df = columns(
        spark,
        "id latitude longitude",
        [(point_id, *point) for point_id, point in enumerate(points)],
    )
    assert collect_sorted_rows(find_nearest_places(places_df, 3, 50_000)) == expected


def test_similar_sets_include_exact_and_near_duplicates(spark, no_broadcast):
    rng = random.Random(3)
    items = [rng.getrandbits(63) for _ in range(3000)]
    sets = (
        [set(items[:12])] * 4
        + [set(items[1:13])] * 2
        + [set(items[:5])] * 2
        + [set(items[100:]), set(items[200:])]
    )
    sets += [set(rng.sample(items, 15)) for _ in range(40)]
    expected = [
        (owner_a, owner_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (owner_a, set_a), (owner_b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 10
        and 2 * len(set_a & set_b) >= len(set_a | set_b)
    ]
    owner_items_df = columns(
        spark,
        "owner item",
        [(owner, item) for owner, item_set in enumerate(sets) for item in item_set],
    )
    assert (
        collect_sorted_rows(find_similar_sets(owner_items_df, 0.5, min_size=10))
        == expected
    )


def test_similar_sets_have_high_recall_at_threshold_across_set_sizes(spark):
    sizes = [4, 20, 100] * 70
    rows = [
        (2 * pair_id + side, 1000 * pair_id + side * size + n)
        for pair_id, size in enumerate(sizes)
        for side in (0, 1)
        for n in range(3 * size)
    ]
    assert find_similar_sets(
        columns(spark, "owner item", rows), 0.5
    ).count() >= 0.97 * len(sizes)


def test_approx_similar_listeners_has_high_recall_and_no_false_positives(
    spark, any_folder
):
    expected = set(
        collect_sorted_rows(
            run_sql(any_folder, load_statement("all_similar_listeners"))
        )
    )
    actual = collect_sorted_rows(approx_similar_listeners(spark, any_folder))
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)
