"""Play sequence analysis: ordering within sessions, song transitions and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
)

from spinmart.functions.calendar import epoch_micros
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import SESSION
from spinmart.operators.basics import symmetrize_pairs
from spinmart.operators.pagerank import pagerank
from spinmart.operators.ranking import top_rows
from spinmart.operators.timeline import (
    POSITION_COLUMN,
    RunningAggregate,
    first_after,
    with_running_aggregates,
    sum_before,
)
from spinmart.scratch import materialize

_STRETCH_PLAYS = 1000


def _deduplicate_plays(
    facts: DataFrame, columns: list[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Keep the minimum ``play`` struct per session and timestamp, then add running ``aggregates`` per session."""
    session_facts = facts.filter(all_not_null(*SESSION))
    by_timestamp = session_facts.groupBy(
        *SESSION, epoch_micros("start_time").alias(POSITION_COLUMN)
    )
    plays = by_timestamp.agg(F.min(struct(*columns)).alias("play"))
    return with_running_aggregates(
        plays, SESSION, rows_like=session_facts, **aggregates
    ).drop(POSITION_COLUMN)


def index_session_plays(facts: DataFrame) -> DataFrame:
    """Return each ``play`` (song and artist id) with its session and ``position``; ``alone`` flags one-play sessions."""
    aggregates = {
        "position": sum_before(lit(1)),
        "next_at": first_after(col(POSITION_COLUMN)),
    }
    plays = _deduplicate_plays(facts, ["song_id", "artist_id"], **aggregates)
    return plays.withColumn(
        "alone", (col("position") == 0) & col("next_at").isNull()
    ).drop("next_at")


def pair_nearby_plays(plays: DataFrame, max_distance: int) -> DataFrame:
    """Pair each indexed ``play`` (of any type) with every ``other`` within ``max_distance`` positions in its session.

    Sessions are split into chunks that overlap by ``max_distance``, so each play is shuffled roughly once and the
    output grows linearly with the number of plays, regardless of session length.
    """
    position = col("position")
    chunk_size = max(_STRETCH_PLAYS, max_distance)
    primary_chunk = floor(position / chunk_size)
    first_chunk = floor(greatest(position - max_distance, lit(0)) / chunk_size)
    chunk_window = Window.partitionBy(*SESSION, "stretch").orderBy("position")
    next_plays = collect_list("play").over(chunk_window.rowsBetween(1, max_distance))
    with_next_plays = plays.withColumn(
        "stretch", explode(sequence(first_chunk, primary_chunk))
    ).withColumn("ahead", next_plays)
    pairs = with_next_plays.filter(col("stretch") == primary_chunk).select(
        "play", explode("ahead").alias("other")
    )
    return symmetrize_pairs(pairs, ["play"], ["other"])


def transition_counts(facts: DataFrame) -> DataFrame:
    """Count transitions between consecutive songs in a session, excluding self-transitions."""
    with_next_song = _deduplicate_plays(
        facts, ["song_id"], next_song_id=first_after(col("play.song_id"))
    )
    transitions = with_next_song.select("play.song_id", "next_song_id").filter(
        col("song_id") != col("next_song_id")
    )
    return transitions.groupBy("song_id", "next_song_id").agg(
        count("*").alias("n_transitions")
    )


def rank_next_songs(facts: DataFrame, limit: int = 5) -> DataFrame:
    """Return each song's most frequent successors with their transition probabilities."""
    counts = materialize(transition_counts(facts))
    totals = counts.groupBy("song_id").agg(F.sum("n_transitions").alias("total"))
    top_transitions = top_rows(
        counts, ["song_id"], [desc("n_transitions"), "next_song_id"], limit, "next_rank"
    )
    probability = (col("n_transitions") / col("total")).alias("probability")
    return top_transitions.join(totals, "song_id").select(
        "song_id", "next_rank", "next_song_id", "n_transitions", probability
    )


def compute_song_pagerank(facts: DataFrame) -> DataFrame:
    """Compute PageRank for each played song, using transition counts as edge weights."""
    songs = facts.select(col("song_id").alias("node")).distinct()
    return pagerank(
        songs, transition_counts(facts).toDF("src", "dst", "weight")
    ).withColumnRenamed("node", "song_id")
