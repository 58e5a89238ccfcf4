"""Song embeddings learned by factorising a play co-occurrence matrix.

Word2Vec would hold the whole vocabulary's vectors in one process and broadcast them. Alternating least
squares (ALS) on the same counts keeps both factor matrices distributed, so it scales to any catalogue size.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    transform,
    zip_with,
)

from spinmart.discovery.sequences import pair_nearby_plays, index_session_plays
from spinmart.operators.basics import union_by_name
from spinmart.operators.joins import skew_join
from spinmart.operators.ordering import sort_with_consecutive_ids
from spinmart.scratch import materialize

# Each ALS iteration shuffles every vector to each block that needs it, so add blocks only once the existing ones
# reach a few hundred megabytes.
_PAIRS_PER_BLOCK = 16_000_000


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _index_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column with a consecutive ``<column>_no`` index assigned in sort order."""
    distinct = materialize(df.select(column).distinct())
    return materialize(sort_with_consecutive_ids(distinct, [column], f"{column}_no"))


def _count_context_cooccurrences(
    facts: DataFrame, song_index: DataFrame, window_size: int
) -> DataFrame:
    """Count co-occurrences of each indexed song with each context (a song or artist, identified by ``context_no``).

    Most songs have few plays, so artist contexts link them to the rest. A song always co-occurs with its own
    artist, so it gets an embedding even if only ever played alone. Ids are encoded as integers before plays are
    paired, since pairs far outnumber plays.
    """
    song_context, artist_context = (
        concat(lit(f"{kind} "), f"play.{kind}_id") for kind in ("song", "artist")
    )
    plays = materialize(index_session_plays(facts).filter(~col("alone")).drop("alone"))
    recordings = materialize(
        facts.groupBy(struct("song_id", "artist_id").alias("play")).count()
    )
    context_keys = union_by_name(
        [
            plays.select(song_context.alias("context")),
            recordings.select(artist_context.alias("context")),
        ]
    )
    context_index = _index_distinct_values(context_keys, "context")

    encoded = skew_join(
        recordings.withColumn("song_id", col("play.song_id")),
        song_index,
        ["song_id"],
        "left",
    )
    for name, context in {"as_song": song_context, "as_artist": artist_context}.items():
        left_keys = recordings.select(context.alias("context"))
        encoded = skew_join(
            encoded.withColumn("context", context),
            context_index,
            ["context"],
            "left",
            left_like=left_keys,
        )
        encoded = encoded.withColumnRenamed("context_no", name)
    encoded = materialize(
        encoded.select(
            "play", "count", struct("song_id_no", "as_song", "as_artist").alias("code")
        )
    )

    plays = (
        skew_join(plays, encoded.drop("count"), ["play"])
        .withColumn("play", col("code"))
        .drop("code")
    )
    neighbour_context = explode(array("other.as_song", "other.as_artist")).alias(
        "context_no"
    )
    neighbour_pairs = pair_nearby_plays(plays, window_size).select(
        "play.song_id_no", neighbour_context, lit(1).alias("count")
    )
    own_artist_pairs = encoded.select(
        "code.song_id_no", col("code.as_artist").alias("context_no"), "count"
    )
    return (
        union_by_name([neighbour_pairs, own_artist_pairs])
        .dropna()
        .groupBy("song_id_no", "context_no")
        .agg(F.sum("count").alias("count"))
    )


def fit_song_vectors(
    facts: DataFrame, dimensions: int = 24, window_size: int = 3, iterations: int = 5
) -> DataFrame:
    """Fit an L2-normalised ``vector`` for each played song, so that dot product equals cosine similarity."""
    song_index = _index_distinct_values(facts, "song_id")
    # ALS preserves this sort order in its shuffle blocks, which improves compression.
    counts = materialize(
        _count_context_cooccurrences(
            facts, song_index, window_size
        ).sortWithinPartitions("context_no", "song_id_no")
    )
    n_pairs = counts.count()
    if not n_pairs:
        return song_index.limit(0).select(
            "song_id", array().cast("array<float>").alias("vector")
        )

    n_blocks = max(
        math.ceil(n_pairs / _PAIRS_PER_BLOCK),
        min(facts.sparkSession.sparkContext.defaultParallelism, 8),
    )
    model = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=20.0,
        regParam=1.0,
        userCol="context_no",
        itemCol="song_id_no",
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=0,
    ).fit(counts.select("context_no", "song_id_no", log1p("count").alias("rating")))

    factors = model.itemFactors.toDF("song_id_no", "factors")
    with_norm = factors.withColumn(
        "norm", greatest(sqrt(_dot(col("factors"), col("factors"))), lit(1e-30))
    )
    unit_vector = transform(
        "factors", lambda value: (value / col("norm")).cast("float")
    )
    return materialize(
        with_norm.join(song_index, "song_id_no").select(
            "song_id", unit_vector.alias("vector")
        )
    )


def find_similar_songs(vectors: DataFrame, song_id: str, limit: int = 10) -> DataFrame:
    """Return the nearest neighbours of ``song_id``, ranked by cosine ``similarity``."""
    query_song = vectors.filter(col("song_id") == song_id).first()
    if query_song is None:
        raise KeyError(f"The song {song_id} has no vector")
    scored = vectors.select(
        "song_id", _dot(col("vector"), lit(query_song.vector)).alias("similarity")
    )
    return (
        scored.filter(col("song_id") != song_id)
        .orderBy(desc("similarity"), "song_id")
        .limit(limit)
    )
