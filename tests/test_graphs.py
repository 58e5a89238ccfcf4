"""Tests for connected components, PageRank, community detection and song embeddings."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest

from spinmart.discovery import sequences
from spinmart.discovery.artists import detect_communities
from spinmart.discovery.queries import artist_communities, song_pagerank
from spinmart.models import embeddings
from spinmart.models.embeddings import find_similar_songs, fit_song_vectors
from spinmart.models.queries import song_embeddings
from spinmart.operators.communities import louvain
from spinmart.operators.components import connected_components
from spinmart.operators.pagerank import pagerank
from spinmart.schemas import SONGPLAY
from spinmart.statements import load_statement
from tests.support import columns, make_table_df, run_sql, collect_sorted_rows


def collect_groups(labelled_df):
    groups = defaultdict(list)
    for member, label in collect_sorted_rows(labelled_df):
        groups[label].append(member)
    return sorted(groups.values())


def solve_pagerank(nodes, edges):
    """Solve the PageRank linear system directly and return the scores wrapped in ``pytest.approx``."""
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[node_index[dst], node_index[src]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return pytest.approx(dict(zip(nodes, scores)), rel=1e-3)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:698]
    pair = nodes[698:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair[::-1],
    ]
    assert collect_groups(
        connected_components(columns(spark, "src dst", edges))
    ) == sorted(map(sorted, (chain, star, pair)))


def test_pagerank_handles_hubs_chains_cycles_and_dangling_nodes(spark, no_broadcast):
    edges = [(0, n, n % 7 + 1) for n in range(1, 300)] + [
        (n, 0, 1) for n in range(1, 200)
    ]
    edges += [(n, n + 1, 1) for n in range(300, 330)] + [
        (330, 329, 1),
        (340, 341, 1),
        (341, 342, 1),
        (342, 340, 1),
    ]
    scores = pagerank(
        spark.range(350).toDF("node"), columns(spark, "src dst weight", edges)
    )
    assert dict(collect_sorted_rows(scores)) == solve_pagerank(range(350), edges)


def test_song_pagerank_matches_exact_solution(spark, small_folder):
    songs = [
        song
        for (song,) in collect_sorted_rows(
            run_sql(small_folder, "SELECT DISTINCT song_id FROM past_songplay")
        )
    ]
    scores = dict(collect_sorted_rows(song_pagerank(spark, small_folder)))
    assert scores == solve_pagerank(
        songs,
        collect_sorted_rows(run_sql(small_folder, load_statement("transition_counts"))),
    )
    assert sum(scores.values()) == pytest.approx(1)


@pytest.fixture(scope="module")
def facts_of_four_genres(spark):
    """Build mostly single-genre sessions, plus one play with no session. An ID's first letter is its genre."""
    rng = random.Random(0)
    plays = [
        {
            "song_id": "Z0-0",
            "artist_id": "Z0",
            "user_id": 0,
            "start_time": datetime(2020, 1, 1),
        }
    ]
    for session in range(800):
        genre = "ABCD"[session % 4]
        for minute in range(6):
            artist = f"{genre if rng.random() < 0.9 else rng.choice('ABCD')}{rng.randrange(12)}"
            start_time = datetime(2020, 1, 1) + timedelta(minutes=minute)
            song = {"song_id": f"{artist}-{rng.randrange(4)}", "artist_id": artist}
            plays.append(
                song
                | {
                    "user_id": session % 50,
                    "session_id": session,
                    "start_time": start_time,
                }
            )
    return make_table_df(spark, SONGPLAY, plays)


def test_detected_communities_match_genres(facts_of_four_genres):
    expected = [sorted(f"{genre}{n}" for n in range(12)) for genre in "ABCD"] + [["Z0"]]
    assert (
        collect_groups(
            detect_communities(facts_of_four_genres).select("artist_id", "community_id")
        )
        == expected
    )


def test_artists_played_far_apart_in_same_sessions_share_community(spark):
    plays = []
    for session in range(20):
        artists = [f"opener{session % 4}", *["everywhere"] * 8, f"closer{session % 4}"]
        for minute, artist in enumerate(artists):
            start_time = datetime(2020, 1, 1, 0, minute)
            plays.append(
                {
                    "artist_id": artist,
                    "user_id": 1,
                    "session_id": session,
                    "start_time": start_time,
                }
            )
    communities = detect_communities(make_table_df(spark, SONGPLAY, plays)).filter(
        "artist_id != 'everywhere'"
    )
    assert collect_groups(communities.select("artist_id", "community_id")) == [
        [f"closer{n}", f"opener{n}"] for n in range(4)
    ]


def test_louvain_finds_each_clique_in_ring_of_cliques(spark):
    cliques = [list(range(start, start + 6)) for start in range(0, 60, 6)]
    inter_clique_edges = [(clique[0], (clique[0] + 7) % 60) for clique in cliques]
    edges = [
        pair
        for nodes in cliques + inter_clique_edges
        for pair in permutations(nodes, 2)
    ]
    assert (
        collect_groups(
            louvain(columns(spark, "src dst weight", [(*edge, 1) for edge in edges]))
        )
        == cliques
    )


def test_artist_communities_exceed_modularity_threshold(spark, small_folder):
    communities = dict(
        collect_sorted_rows(
            artist_communities(spark, small_folder).select("artist_id", "community_id")
        )
    )
    assert (
        len(communities)
        == run_sql(
            small_folder, "SELECT DISTINCT artist_id FROM past_songplay"
        ).num_rows
    )
    cooccurrences = run_sql(
        small_folder,
        """WITH heard AS (SELECT DISTINCT user_id, session_id, artist_id FROM past_songplay)
           SELECT one.artist_id, other.artist_id AS other_id
           FROM heard AS one JOIN heard AS other USING (user_id, session_id) WHERE one.artist_id <> other_id""",
    )
    src_labels, dst_labels = np.array(
        [
            [communities[artist] for artist in pair]
            for pair in collect_sorted_rows(cooccurrences)
        ]
    ).T
    degree_shares = np.unique(src_labels, return_counts=True)[1] / len(src_labels)
    assert (src_labels == dst_labels).mean() - degree_shares @ degree_shares > 0.3


def test_consecutive_songs_have_closer_embeddings_than_random_pairs(
    spark, small_folder
):
    vectors = {
        song: np.array(vector)
        for song, vector, *_ in collect_sorted_rows(
            song_embeddings(spark, small_folder)
        )
    }
    assert (
        len(vectors)
        == run_sql(small_folder, "SELECT DISTINCT song_id FROM past_songplay").num_rows
    )
    transitions = collect_sorted_rows(
        run_sql(small_folder, load_statement("transition_counts"))
    )
    pairs = [(src, dst) for src, dst, _ in transitions if src != dst]
    src, dst = (
        np.array([vectors[song] for song in song_ids]) for song_ids in zip(*pairs)
    )
    shuffled = np.random.default_rng(0).permutation(dst)
    assert (src * dst).sum(axis=1).mean() > (src * shuffled).sum(axis=1).mean() + 0.2


def test_song_vector_nearest_neighbours_share_genre(facts_of_four_genres):
    vectors = fit_song_vectors(facts_of_four_genres)
    songs, matrix = map(np.array, zip(*collect_sorted_rows(vectors)))
    similarity = matrix @ matrix.T
    assert len(songs) == 4 * 12 * 4 + 1
    assert np.diag(similarity) == pytest.approx(1, abs=1e-5)
    genres = np.array([song[0] for song in songs])
    assert (genres[np.argsort(-similarity)[:, 1:11]] == genres[:, None]).mean() > 0.9
    assert {
        song[0]
        for song, _ in collect_sorted_rows(find_similar_songs(vectors, "B3-1", 5))
    } == {"B"}


def test_cooccurrences_are_counted_by_index_across_session_chunks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_STRETCH_PLAYS", 4)
    play_order = [1 + n * n % 5 for n in range(14)]
    play = {
        "song_id": "S0",
        "artist_id": "A",
        "user_id": 1,
        "session_id": 0,
        "start_time": datetime(2020, 1, 1),
    }
    plays = [play] + [
        play
        | {
            "song_id": f"S{song}",
            "session_id": 1,
            "start_time": datetime(2020, 1, 1, 0, minute),
        }
        for minute, song in enumerate(play_order)
    ]
    songs = columns(spark, "song_id song_id_no", [(f"S{n}", n) for n in range(6)])
    context_index = {song: i for i, song in enumerate(sorted(set(play_order)), 1)}
    expected = Counter((song, 0) for song in [0, *play_order])
    context_pairs = [
        (play_order[a], play_order[b])
        for a, b in permutations(range(14), 2)
        if abs(a - b) <= 3
    ]
    expected += Counter(
        (song, context)
        for song, neighbour in context_pairs
        for context in (0, context_index[neighbour])
    )
    counts = embeddings._count_context_cooccurrences(
        make_table_df(spark, SONGPLAY, plays), songs, 3
    )
    assert collect_sorted_rows(counts) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
