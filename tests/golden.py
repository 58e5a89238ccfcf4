"""A small golden dataset with hand-computed expected results. All people and songs are fictional."""

from __future__ import annotations

import json
from pathlib import Path

from tests.support import LOG_PATHS, write_file

_LIMA = {
    "artist_location": "Lima",
    "artist_latitude": -12.04637,
    "artist_longitude": -77.04279,
}
_ASTER = {"artist_id": "AR1", "artist_name": "Aster"}
_BELA = {"artist_id": "AR2", "artist_name": "Béla"}

CATALOGUE = [
    {
        "song_id": "SO1",
        "title": "Dawn",
        **_ASTER,
        **_LIMA,
        "duration": 218.5,
        "year": 2001,
    },
    {
        "song_id": "SO2",
        "title": "Dusk",
        **_ASTER,
        **_LIMA,
        "duration": 100.4,
        "year": 0,
    },
    {
        "song_id": "SO3",
        "title": "Dusk",
        **_ASTER,
        "artist_location": "Oslo",
        "duration": 305,
        "year": 2005,
    },
    {
        "song_id": "SO4",
        "title": "Dawn",
        **_BELA,
        "artist_location": None,
        "duration": 90,
        "year": 1999,
        "extra": 1,
    },
    {"song_id": "SO5", "title": "Noon", **_BELA},
]


def play(artist, song, ts, user_id, level="free") -> dict:
    return {
        "page": "NextSong",
        "artist": artist,
        "song": song,
        "ts": ts,
        "userId": user_id,
        "level": level,
    }


LOG = [
    play("Aster", "Dawn", 1541289599999, "1"),
    play("Aster", "Dusk", 1541289600000, "1", "paid"),
    play("Béla", "Dawn", 1546257600000, 2),
    play("aster", "Dawn", 1546257660000, "2"),
    play("Aster ", "Dawn", 1609459200000, "3", "paid"),
    {"page": "Home", "ts": 1609459260000, "userId": ""},
    play(None, None, 1609459320000, ""),
    play("Aster", "Dawn", 1609459380000, "3") | {"page": "Home"},
]

EXPECTED_ROW_COUNTS = {
    "staging_events": 8,
    "staging_songs": 5,
    "songplay": 5,
    "users": 5,
    "songs": 5,
    "artists": 3,
    "time": 5,
}


def write_source_files(
    folder: Path, more_log=(), more_songs=()
) -> tuple[str, str, str]:
    """Write the source files to nested directories and return the log, JSONPaths file and catalogue paths."""
    write_file(folder / "log/2018/11/a.json", *LOG[:4], "\t")
    write_file(folder / "log/2021/b.json", *LOG[4:], *more_log)
    for index, song in enumerate([*CATALOGUE, *more_songs]):
        write_file(
            folder / f"songs/A/{index % 2}/{index}.json", json.dumps(song, indent=2)
        )
    return (
        str(folder / "log"),
        write_file(folder / "paths.json", {"jsonpaths": LOG_PATHS}),
        str(folder / "songs"),
    )
