"""A small synthetic dataset covering the edge cases that the schemas allow.

Values have low cardinality, so ties and duplicates are common. The data has frequent nulls, is skewed towards one
user and one song, and includes timestamps on exact boundaries, in a daylight-saving gap and before 1970.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from spinmart.schemas import STAGING_EVENTS
from tests.support import LOG_KEYS, write_dataset

# The last two values sort in opposite orders in UTF-8 and UTF-16.
_NAMES = [
    "Aster",
    "aster",
    " Aster",
    "Béla",
    "Béla",
    "",
    "Cor  Vus",
    "Cor Vus",
    "～",
    "\U0001f3b5",
]
_TITLES = [
    "Dawn",
    "DAWN",
    "Dwan",
    "Dusk",
    "Dusk (Live)",
    "",
    "ΟΔΟΣ",
    "οδος",
    "～",
    "\U0001f3b5",
]
_PAGES = (
    ["NextSong"] * 12
    + ["Like"] * 3
    + ["Plans", "Checkout", "Upgraded", "Downgraded", "nextsong", "Home"]
)
_DAYS = [
    datetime(1969, 12, 31, 23),
    datetime(2019, 12, 29, 23),
    datetime(2020, 3, 8, 1),
    datetime(2020, 8, 31, 23),
    datetime(2020, 9, 30, 23),
    datetime(2020, 11, 1),
    datetime(2020, 11, 2),
    datetime(2020, 11, 8),
    datetime(2020, 11, 29),
    datetime(2020, 12, 20),
    datetime(2021, 1, 10, 23),
]
_POSITIONS = [
    ("0", "179.9999"),
    ("0.1", "-179.9"),
    ("0", "180"),
    ("0", "-180"),
    ("90", "0"),
    ("89.9", "120"),
    ("10", "10"),
    ("10", "10"),
    ("10.0001", "10"),
    ("10.4496", "10"),
    ("120", "10"),
]
_MALFORMED_RECORDS = [
    "{bad",
    "42",
    "null",
    "[{}]",
    "{}{}",
    "{},{}",
    "{}] junk",
    '{"a":1,"a":1}',
    '{"a":{"b":1,"b":2}}',
]
_BLANKS = ["", " \t", "\r"]


class _DataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.07 else value

    def hot(self, values):
        return values[0] if self.random() < 0.33 else self.choice(values)

    def moment(self) -> datetime:
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1000]))
        return self.choice(_DAYS) + timedelta(minutes=5 * self.randrange(30)) + jitter

    def person(self) -> dict:
        return {
            "first_name": self.maybe(self.choice(_NAMES[-3:])),
            "last_name": self.maybe(self.choice(["Vale", ""])),
            "gender": self.maybe(self.choice("FMX")),
            "level": self.maybe(self.choice(["free", "paid"])),
        }

    def event(self) -> dict:
        values = {
            "artist_name": self.hot(_NAMES + ["Nobody"]),
            "song": self.hot(_TITLES + ["Dawm", "Dusk (Lvie)"]),
            "page": self.choice(_PAGES) if self.random() > 0.004 else "Close Account",
            "item_in_session": self.choice([0, 1, 2, 5, 2**31 - 1, -(2**31)]),
            "length": Decimal(
                self.choice([0, -5, 300, 600, 601, 3600])
                if self.random() > 0.003
                else 10**17
            ),
            "location": self.choice(["Lima", "lima", ""]),
            "session_id": self.hot([1, 2, 3, 2**40]),
            "status": self.choice([200, 200, 399, 400, 500]),
            "ts": self.moment(),
            "user_id": self.hot([7, -1, 2**40, *range(10, 20)]),
        }
        return {
            name: self.maybe(value) for name, value in values.items()
        } | self.person()

    def song(self) -> dict:
        artist_index = self.randrange(25)
        latitude, longitude = self.choice(_POSITIONS)
        values = {
            "artist_id": f"AR{artist_index}",
            "artist_name": _NAMES[
                (artist_index + (self.random() < 0.05)) % len(_NAMES)
            ],
            "artist_latitude": Decimal(latitude),
            "artist_longitude": Decimal(longitude),
            "artist_location": self.choice(["", "Oslo", "～", "\U0001f3b5"]),
            "song_id": f"SO{self.randrange(40)}",
            "title": self.hot(_TITLES),
            "duration": Decimal(self.choice([0, 200, 400, 500, 700])),
            "year": self.choice([0, -1, 1999, 2000, 2011]),
        }
        return {name: self.maybe(value) for name, value in values.items()}

    def fact(self) -> dict:
        song_index = self.hot(range(44))
        return {
            "start_time": self.moment(),
            "user_id": self.hot([7, -1, *range(12, 24)]),
            "level": self.maybe(self.choice(["free", "paid"])),
            "song_id": f"SO{song_index}",
            "artist_id": f"AR{song_index % 28}",
            "session_id": self.maybe(self.hot(range(4))),
            "location": self.maybe(self.choice(["Lima", ""])),
        }

    def log_body(self, event: dict) -> str:
        record = {
            key: event.get(column)
            for key, column in zip(LOG_KEYS, STAGING_EVENTS.columns)
        }
        if event["ts"]:
            record["ts"] = (event["ts"] - datetime(1970, 1, 1)) // timedelta(
                milliseconds=1
            )
        return json.dumps(record, default=str, ensure_ascii=self.random() < 0.5)


def _build_delivery_records(
    bodies: list[str], bad_bodies: list[str], bad_day: int
) -> list[dict]:
    day_offsets = [n % 4 for n in range(len(bodies))] + [bad_day] * len(bad_bodies)
    return [
        {"delivered_at": datetime(2021, 1, 28) + timedelta(days=offset), "body": body}
        for offset, body in zip(day_offsets, bodies + bad_bodies)
    ]


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    generator = _DataGenerator(seed)
    events = [generator.event() for _ in range(1200)]
    events += events[:40] + [events[0]] * 30
    songs = [generator.song() for _ in range(90)]
    facts = [generator.fact() for _ in range(700)]
    facts += facts[:30]

    valid_lines = [
        generator.log_body(event)
        for event in events[:60] + [generator.event() for _ in range(150)] * 2
    ]
    invalid_lines = [
        '{"gender":"é"}',
        '{"status":40000,"userId":"x"}',
        '{"ts":1.5}',
        '{"length":true}',
    ]
    lines = _build_delivery_records(
        valid_lines + _BLANKS + ["{}"], _MALFORMED_RECORDS + invalid_lines, bad_day=1
    )
    lines.append({"delivered_at": datetime(2021, 2, 9), "body": " "})
    valid_files = [
        json.dumps(song, default=str, indent=1)
        for song in songs[:10] + [generator.song() for _ in range(50)]
    ]
    files = _build_delivery_records(
        valid_files + _BLANKS,
        _MALFORMED_RECORDS + ['{"artist_latitude":999.99995}'],
        bad_day=2,
    )

    return write_dataset(
        folder,
        staging_events=events,
        staging_songs=songs + songs[:8],
        past_songplay=[fact | {"songplay_id": 3 * n} for n, fact in enumerate(facts)],
        past_users=[
            {"user_id": generator.hot([7, *range(14, 26)])} | generator.person()
            for _ in range(120)
        ],
        log_lines=[
            line
            | {
                "file_path": f"activity/{line['delivered_at']:%Y/%m/%d}/a.json",
                "line_no": n,
            }
            for n, line in enumerate(lines, 1)
        ],
        song_files=[
            file | {"file_path": f"catalogue/{n % 3}/{n}.json"}
            for n, file in enumerate(files)
        ],
    )
