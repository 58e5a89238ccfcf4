"""Artist entity resolution, community detection and geographic nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import SESSION
from spinmart.maintenance.catalogue import get_artist_coordinates
from spinmart.operators.basics import symmetrize_pairs
from spinmart.operators.communities import louvain
from spinmart.operators.components import connected_components
from spinmart.operators.joins import skew_join
from spinmart.operators.neighbours import find_nearest_places
from spinmart.scratch import materialize


def _assign_groups(artists: DataFrame, labels: DataFrame, prefix: str) -> DataFrame:
    """Group artists by their ``node`` label. Unlabelled artists form singleton groups.

    Adds ``<prefix>_id`` (the smallest artist id in the group) and ``<prefix>_size``.
    """
    labelled = artists.join(labels.toDF("node", "label"), "node", "left")
    labelled = materialize(
        labelled.withColumn("label", coalesce("label", "node")).drop("node")
    )
    groups = labelled.groupBy("label").agg(
        F.min("artist_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return skew_join(labelled, groups, ["label"]).drop("label")


def find_identity_groups(catalogue: DataFrame) -> DataFrame:
    """Group artist ids into connected components based on shared artist names.

    Each id is linked only to the smallest id for each of its names, giving the same components as linking all pairs.
    """
    credits = materialize(
        catalogue.filter(all_not_null("artist_id"))
        .select("artist_id", "artist_name")
        .distinct()
    )
    named_credits = credits.filter(col("artist_name") != "")
    min_id_by_name = named_credits.groupBy("artist_name").agg(
        F.min("artist_id").alias("dst")
    )
    edges = skew_join(named_credits, min_id_by_name, ["artist_name"]).select(
        col("artist_id").alias("src"), "dst"
    )
    artists = (
        credits.select("artist_id").distinct().withColumn("node", col("artist_id"))
    )
    return _assign_groups(artists, connected_components(edges), "group")


def detect_communities(facts: DataFrame) -> DataFrame:
    """Detect Louvain communities of artists played in the same sessions.

    A bipartite artist-session graph connects all artists in a session, regardless of the distance between
    their plays, using one edge per membership rather than one per artist pair.
    """
    # Integer hashes join and sort faster than strings; a collision would only put two artists in one community.
    node_columns = xxhash64("artist_id").alias("src"), xxhash64(*SESSION).alias("dst")
    memberships = facts.filter(all_not_null(*SESSION)).select(*node_columns).distinct()
    edges = symmetrize_pairs(memberships.withColumn("weight", lit(1)), ["src"], ["dst"])
    artists = (
        facts.groupBy("artist_id")
        .agg(count("*").alias("n_plays"))
        .withColumn("node", xxhash64("artist_id"))
    )
    communities = _assign_groups(artists, louvain(edges), "community")
    return communities.select("artist_id", "community_id", "community_size", "n_plays")


def find_nearest_artists(
    catalogue: DataFrame, limit: int = 3, radius_m: int = 50_000
) -> DataFrame:
    """Return up to ``limit`` nearest neighbours within ``radius_m`` metres for each artist with coordinates."""
    coordinates = get_artist_coordinates(catalogue).withColumnRenamed("artist_id", "id")
    return find_nearest_places(coordinates, limit, radius_m).withColumnRenamed(
        "id", "artist_id"
    )
