"""Query entry points that run the discovery jobs on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinmart.discovery import artists, sequences, similarity
from spinmart.sources.dataset import Dataset


def song_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five songs most often played right after each song."""
    return sequences.rank_next_songs(Dataset(spark, folder).facts)


def song_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank over the song transition graph."""
    return sequences.compute_song_pagerank(Dataset(spark, folder).facts)


def artist_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Find each artist's ten most similar artists by session co-occurrence."""
    return similarity.find_similar_artists(Dataset(spark, folder).facts)


def frequent_song_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine song pairs and triples that co-occur in at least five sessions."""
    return similarity.mine_frequent_song_sets(Dataset(spark, folder).facts)


def approx_similar_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of users with similar sets of played songs using MinHash."""
    return similarity.find_similar_listeners(Dataset(spark, folder).events)


def artist_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group artist ids linked by shared names to identify merge candidates."""
    return artists.find_identity_groups(Dataset(spark, folder).catalogue)


def artist_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster artists by shared sessions as a proxy for genre, which the catalogue lacks."""
    return artists.detect_communities(Dataset(spark, folder).facts)


def nearest_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three nearest artists within 50 km of each artist with coordinates."""
    return artists.find_nearest_artists(Dataset(spark, folder).catalogue)
