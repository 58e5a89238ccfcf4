"""Song recommendations based on each listener's artist preferences.

The model assumes that a listener chooses an artist and then one of that artist's songs::

    p(song | user) = p(artist | user) * p(song | artist)

``p(artist | user)`` is the user's own distribution, smoothed towards the global one with a Dirichlet prior
whose strength is fitted by leave-one-out likelihood (Zhai and Lafferty 2002). Unlike the scores of a
factor model, these can be ranked exactly without scoring every song for every user.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, desc, least, length, lit, log

from spinmart.concurrency import run_concurrently
from spinmart.operators.basics import explode_range, repartition_by_keys, union_by_name
from spinmart.operators.joins import skew_join
from spinmart.operators.ordering import sort_with_consecutive_ids
from spinmart.operators.ranking import top_rows
from spinmart.scratch import materialize
from spinmart.sources.warehouse import Warehouse

_PRIOR_STRENGTHS = [2.0**power for power in range(13)]


def _rank_songs_by_listeners(listens: DataFrame) -> DataFrame:
    """Rank songs by listener count: globally in ``chart_no``, and in one contiguous range per artist in ``shelf_no``."""
    songs = listens.groupBy("song_id").agg(
        F.min("artist_id").alias("artist_id"), count("*").alias("listeners")
    )
    popularity_order = [desc("listeners"), "song_id"]
    ranked = sort_with_consecutive_ids(songs, popularity_order, "chart_no")
    return sort_with_consecutive_ids(
        ranked, ["artist_id", *popularity_order], "shelf_no"
    )


def _fit_prior_strength(preferences: DataFrame) -> float:
    """Return the prior strength that maximizes the leave-one-out likelihood of each played song's artist."""
    held_out_weight = col("weight") / col("n_heard")

    def log_likelihood(strength: float) -> Column:
        artist_weight = col("weight") - held_out_weight + strength * col("artist_share")
        return F.sum(
            col("n_heard")
            * log(artist_weight / (col("user_weight") - held_out_weight + strength))
        )

    likelihoods = (
        preferences.agg(*map(log_likelihood, _PRIOR_STRENGTHS)).fillna(0).first()
    )
    return max(zip(likelihoods, _PRIOR_STRENGTHS))[1]


@dataclass(frozen=True)
class TasteModel:
    """A recommender that scores a song for a user as its ``listeners`` count times a ``rate``.

    The rate comes from ``tastes`` if the user has played the song's artist, and from ``users`` otherwise.
    """

    songs: DataFrame
    users: DataFrame
    tastes: DataFrame
    heard: DataFrame

    @classmethod
    def fit(cls, facts: DataFrame) -> TasteModel:
        """Estimate song popularity and each listener's artist preferences from ``facts``."""
        # Each doubling of a song's plays adds one to its weight. Integer weights keep the fit deterministic.
        weight = length(F.bin(count("*"))).alias("weight")
        listens = materialize(
            facts.groupBy("user_id", "song_id").agg(
                F.min("artist_id").alias("artist_id"), weight
            )
        )
        n_listens = max(listens.count(), 1)
        songs = materialize(_rank_songs_by_listeners(listens))
        artists = songs.groupBy("artist_id").agg(
            (F.sum("listeners") / n_listens).alias("artist_share"),
            F.min("shelf_no").alias("shelf_start"),
            F.max("shelf_no").alias("shelf_end"),
        )
        users = listens.groupBy("user_id").agg(
            F.sum("weight").alias("user_weight"), count("*").alias("n_heard")
        )
        user_artist_totals = (
            skew_join(
                listens.drop("artist_id"),
                songs.select("song_id", "artist_id"),
                ["song_id"],
            )
            .groupBy("user_id", "artist_id")
            .agg(F.sum("weight").alias("weight"), count("*").alias("n_heard"))
        )
        preferences = skew_join(
            user_artist_totals, artists, ["artist_id"], left_like=listens
        )
        preferences = materialize(
            skew_join(
                preferences, users.drop("n_heard"), ["user_id"], left_like=listens
            )
        )

        strength = _fit_prior_strength(preferences)
        normalizer = (col("user_weight") + strength) * n_listens
        artist_rate = (col("weight") / col("artist_share") + strength) / normalizer
        return cls(
            songs=songs,
            users=users.select(
                "user_id", "n_heard", (strength / normalizer).alias("rate")
            ),
            tastes=preferences.select(
                "user_id",
                "artist_id",
                "n_heard",
                "shelf_start",
                "shelf_end",
                artist_rate.alias("rate"),
            ),
            heard=listens.select("user_id", "song_id"),
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Store the model as the tables ``<name>_songs``, ``<name>_users`` and so on."""
        tables = vars(self)
        run_concurrently(
            warehouse.spark,
            lambda table: warehouse.replace(f"{name}_{table}", tables[table]),
            tables,
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> TasteModel:
        return cls(
            **{
                field.name: warehouse.read(f"{name}_{field.name}")
                for field in fields(cls)
            }
        )

    def recommend(self, limit: int = 10) -> DataFrame:
        """Return the top ``limit`` unplayed songs for each user.

        In any popularity ranking, the best unplayed songs are within the first ``limit + n_heard``
        positions. Only those candidates are scored, for each artist the user has played and for the global ranking.
        """
        max_offset = col("n_heard") + limit - 1

        def score_candidates(
            rates: DataFrame, rank_col: str, start: Column, end: Column
        ) -> DataFrame:
            ranks = explode_range(
                repartition_by_keys(rates, *rates.columns), rank_col, start, end
            )
            songs = self.songs.select(rank_col, "song_id", "listeners")
            candidates = skew_join(
                ranks.select("user_id", "rate", rank_col),
                songs,
                [rank_col],
                left_exploded=True,
            )
            return candidates.select(
                "user_id", "song_id", (col("rate") * col("listeners")).alias("score")
            )

        artist_start = col("shelf_start")
        artist_candidates = score_candidates(
            self.tastes,
            "shelf_no",
            artist_start,
            least("shelf_end", artist_start + max_offset),
        )
        global_candidates = score_candidates(self.users, "chart_no", lit(0), max_offset)
        unplayed = (
            union_by_name([artist_candidates, global_candidates, self.heard])
            .groupBy("user_id", "song_id")
            .agg(
                F.max("score").alias("score"),
                bool_and(col("score").isNotNull()).alias("is_new"),
            )
            .filter("is_new")
        )
        ranked = top_rows(
            unplayed, ["user_id"], [desc("score"), "song_id"], limit, "song_rank"
        )
        return ranked.select("user_id", "song_rank", "song_id", "score")
