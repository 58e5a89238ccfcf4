"""Artist and song co-occurrence, and listener similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, struct, xxhash64

from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import SESSION, SONG_NAME
from spinmart.operators.cooccurrence import find_frequent_itemsets, find_similar_items
from spinmart.operators.minhash import find_similar_sets
from spinmart.plans.star import filter_matchable_plays
from spinmart.scratch import materialize


def _build_session_baskets(facts: DataFrame, item_column: str) -> DataFrame:
    session_items = (
        facts.filter(all_not_null(*SESSION)).select(*SESSION, item_column).distinct()
    )
    return materialize(
        session_items.select(
            struct(*SESSION).alias("basket"), col(item_column).alias("item")
        )
    )


def find_similar_artists(
    facts: DataFrame, limit: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's most similar artists, ranked by Jaccard similarity of their session sets."""
    ranked = find_similar_items(
        _build_session_baskets(facts, "artist_id"), limit, min_shared
    )
    return ranked.select(
        col("item").alias("artist_id"),
        col("rank").alias("similar_rank"),
        col("other").alias("similar_artist_id"),
        "n_shared",
        "jaccard",
    )


def mine_frequent_song_sets(facts: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Mine frequent song pairs and triples from sessions. ``lift`` is the ratio of observed to expected support."""
    song_columns = [
        get("items", index).alias(f"song_{index + 1}") for index in range(3)
    ]
    itemsets = find_frequent_itemsets(
        _build_session_baskets(facts, "song_id"), min_sessions
    )
    return itemsets.select(*song_columns, col("support").alias("n_sessions"), "lift")


def find_similar_listeners(
    events: DataFrame, threshold: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Find user pairs with similar song sets using MinHash. May miss a few pairs, but has no false positives."""
    plays = filter_matchable_plays(events).filter(all_not_null("user_id"))
    user_songs = materialize(
        plays.select(
            col("user_id").alias("owner"), xxhash64(*SONG_NAME).alias("item")
        ).distinct()
    )
    return find_similar_sets(user_songs, threshold, min_songs).withColumnsRenamed(
        {"owner_a": "user_a", "owner_b": "user_b"}
    )
