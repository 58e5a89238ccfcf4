"""Constants and predicates for the request log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

# Page names used by the jobs, as logged by the player.
PLAY = "NextSong"
LIKE = "Like"
PLANS = "Plans"
CHECKOUT = "Checkout"
UPGRADED = "Upgraded"
DOWNGRADED = "Downgraded"
CLOSE_ACCOUNT = "Close Account"

# Composite key, because session ids are occasionally reused across users.
SESSION = ["user_id", "session_id"]

# The log identifies a song only by artist name and title.
SONG_NAME = ["artist_name", "song"]


def on_page(*pages: str) -> Column:
    return col("page").isin(*pages)


def is_play() -> Column:
    return col("page") == PLAY


def is_error() -> Column:
    return col("status") >= 400
