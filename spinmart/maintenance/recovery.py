"""Recovery of plays that the star schema build drops but whose user or song can be reliably inferred.

Recovered facts are kept separate from the fact table because they rely on inference, not just the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import SONG_NAME
from spinmart.operators.basics import union_by_name
from spinmart.plans import star
from spinmart.quality.matching import rematch_normalised
from spinmart.reports.sessions import attribute_anonymous_requests
from spinmart.schemas import SONGPLAY
from spinmart.scratch import materialize

_PLAY_COLUMNS = [
    "page",
    "ts",
    *SONG_NAME,
    "level",
    "session_id",
    "location",
    "user_agent",
]


def recovered_facts(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build facts for recoverable plays, recording the strategy used in ``recovered_by``.

    'session' attributes an anonymous play to the nearest known user in its session. 'spelling' matches a play to
    a unique song after normalising case, whitespace and Unicode form, and takes both ids from the matching row.
    """
    attributed = attribute_anonymous_requests(events, _PLAY_COLUMNS).withColumnRenamed(
        "attributed_user_id", "user_id"
    )
    attributed = materialize(
        star.filter_matchable_plays(attributed).filter(all_not_null("user_id"))
    )
    unique_matches = rematch_normalised(events, catalogue).filter(
        col("n_candidates") == 1
    )
    aliases = materialize(unique_matches.withColumnRenamed("song", "title"))
    strategies = {
        "session": (attributed, catalogue),
        "spelling": (events, aliases),
        "session and spelling": (attributed, aliases),
    }
    facts = union_by_name(
        star.build_songplay_rows(*inputs).withColumn("recovered_by", lit(name))
        for name, inputs in strategies.items()
    )
    return facts.filter(all_not_null(*SONGPLAY.required_columns))
