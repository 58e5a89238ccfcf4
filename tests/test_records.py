"""Tests for raw record ingestion: framing, type conversion, column widths, JSON path mappings and file discovery."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from spinmart.schemas import STAGING_EVENTS, STAGING_SONGS
from spinmart.session import temporary_settings
from spinmart.sources.delivery import read_log_source
from spinmart.sources.files import (
    Framing,
    HiddenFilesError,
    read_numbered_lines,
    read_records,
    stream_records,
)
from spinmart.sources.json_records import JsonSource, PathMapping
from tests.support import (
    LOG_PATHS,
    columns,
    get_physical_plan,
    make_json_source,
    collect_sorted_rows,
    write_file,
)

# All records in this module are synthetic, and many are intentionally invalid.
MALFORMED_RECORDS = [
    "{bad",
    '{"page":"Home"',
    '{"page":"Home"}{"page":"Home"}',
    '{"page":"Home"},{"page":"Home"}',
    '{"page":"Home"}] junk',
    '{"page":"Home"},"end"] junk',
    '{"page":"Home",}',
    "{'page':'Home'}",
    '{"page":"a\tb"}',
    '{"status":NaN}',
    '{"status":01}',
    '{"status":01e1}',
    '{"status":1e}',
    '{"a":1,"\\u0061":2}',
    '{"extra":[{"b":1,"b":2}]}',
    '[{"page":"Home"}]',
    "42",
    "null",
    "\x0c",
]

VALID_VALUE_CASES = [
    ('{"userId":" 39 "}', "user_id", 39),
    ('{"userId":"  "}', "user_id", None),
    ('{"userid":1}', "user_id", None),
    ('{"extra":{"userId":1}}', "user_id", None),
    ('{"userId":7.0}', "user_id", 7),
    ('{"userId":"1.20e2"}', "user_id", 120),
    ('{"userId":"-0.0"}', "user_id", 0),
    ('{"userId":9007199254740993.0}', "user_id", 9007199254740993),
    ('{"userId":-9223372036854775808}', "user_id", -(2**63)),
    ('{"userId":9007199254740993e0}', "user_id", 9007199254740993),
    ('{"userId":9.223372036854775807e18}', "user_id", 2**63 - 1),
    ('{"length":2.1849999999999999999e2}', "length", Decimal(218)),
    (
        '{"page":"\\":1e5\\\\","x":[1, -2E+3],"userId": 9007199254740993e0}',
        "user_id",
        9007199254740993,
    ),
    ('{"page":"\\":1e5\\\\","userId":1e0}', "page", '":1e5\\'),
    ('{"length":218.5}', "length", Decimal(219)),
    ('{"length":-0.5}', "length", Decimal(-1)),
    ('{"length":218.49999999999999999999}', "length", Decimal(218)),
    ('{"ts":1.583634600001e12}', "ts", datetime(2020, 3, 8, 2, 30, 0, 1000)),
    ('{"ts":-62135596800000}', "ts", datetime.min),
    ('{"ts":"253402300799999"}', "ts", datetime(9999, 12, 31, 23, 59, 59, 999000)),
    (' \r\n{ "page" : " a\\t  " }\t', "page", " a\t"),
    ('{"page":""}', "page", ""),
    ('{"page":"null"}', "page", "null"),
    ('{"page":null}', "page", None),
    ('{"page":{"a":[true]}}', "page", '{"a":[true]}'),
    ('{"gender":"\\u0046    "}', "gender", "F"),
]

PARSE_ERROR_CASES = [
    ('{"userId":"abc"}', "bad_number", "user_id"),
    ('{"userId":"+5"}', "bad_number", "user_id"),
    ('{"userId":"5\\n"}', "bad_number", "user_id"),
    ('{"userId":"\\t"}', "bad_number", "user_id"),
    ('{"userId":[1]}', "bad_number", "user_id"),
    ('{"userId":9223372036854775808}', "bad_number", "user_id"),
    (
        '{"userId":"1.00000000000000000000000000000000000000001"}',
        "bad_number",
        "user_id",
    ),
    ('{"userId":1e-400}', "bad_number", "user_id"),
    ('{"status":40000}', "bad_number", "status"),
    ('{"length":true}', "bad_number", "length"),
    ('{"length":1e400}', "bad_number", "length"),
    ('{"length":999999999999999999.5}', "bad_number", "length"),
    ('{"ts":253402300800000}', "bad_number", "ts"),
    ('{"ts":9223372036854775807}', "bad_number", "ts"),
    ('{"method":"POST"}', "too_wide", "method"),
    ('{"userId":"x","gender":"é"}', "too_wide", "gender"),
]


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, spark):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def loaded(spark, bodies, table=STAGING_EVENTS):
    return (
        make_json_source(spark, table, bodies)
        .rows()
        .toArrow()
        .sort_by("line_no")
        .to_pylist()
    )


def test_record_must_be_single_valid_json_object(spark):
    assert [row["rejection"]["reason"] for row in loaded(spark, MALFORMED_RECORDS)] == [
        "malformed"
    ] * len(MALFORMED_RECORDS)


def test_blank_records_are_skipped(spark):
    assert [row["line_no"] for row in loaded(spark, ["", " \t\r\n", "{}"])] == [3]


def test_values_are_cast_to_schema_types(spark, any_ansi_mode):
    rows = loaded(spark, [body for body, _, _ in VALID_VALUE_CASES])
    assert [
        (row["body"], column, row[column])
        for row, (_, column, _) in zip(rows, VALID_VALUE_CASES)
    ] == VALID_VALUE_CASES
    assert not any(row["rejection"] for row in rows)


def test_rejection_reports_first_invalid_column(spark, any_ansi_mode):
    rejections = [
        row["rejection"]
        for row in loaded(spark, [body for body, _, _ in PARSE_ERROR_CASES])
    ]
    assert [
        (rejection["body"], rejection["reason"], rejection["column_name"])
        for rejection in rejections
    ] == PARSE_ERROR_CASES


def test_quoted_and_unquoted_numbers_parse_identically(spark):
    number_pattern = r'\{("\w+"):"?(-?[0-9][0-9.e+-]*)"?\}'
    numeric_cases = [
        match.groups()
        for body, _, _ in VALID_VALUE_CASES + PARSE_ERROR_CASES
        if (match := re.fullmatch(number_pattern, body))
    ]

    def parse_numeric_cases(quote):
        rows = loaded(
            spark, [f"{{{key}:{quote}{text}{quote}}}" for key, text in numeric_cases]
        )
        return [
            row
            | {
                "body": None,
                "rejection": row["rejection"] and row["rejection"]["reason"],
            }
            for row in rows
        ]

    assert len(numeric_cases) > 20
    assert parse_numeric_cases("") == parse_numeric_cases('"')


def test_catalogue_keys_match_by_exact_name(spark):
    (row,) = loaded(
        spark,
        ['{"Year":1999,"artist_latitude":-12.04635,"song_id":"SO1 "}'],
        STAGING_SONGS,
    )
    assert (row["year"], row["artist_latitude"], row["song_id"]) == (
        None,
        Decimal("-12.0464"),
        "SO1",
    )


def test_json_is_parsed_once_without_python_udfs(spark, tmp_path):
    records_df = read_records(
        spark, write_file(tmp_path / "a.json", "{}"), Framing.LINES
    )
    with temporary_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_physical_plan(
            JsonSource(records_df, PathMapping(STAGING_EVENTS, LOG_PATHS)).valid_rows()
        )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_json_paths_extract_nested_values(spark):
    mapping = PathMapping(STAGING_EVENTS, ("$.track['artists'][1]", *LOG_PATHS[1:]))
    records_df = make_json_source(
        spark, STAGING_EVENTS, ['{"track":{"artists":["Aster","Béla"]}}']
    ).records
    assert JsonSource(records_df, mapping).valid_rows().first().artist_name == "Béla"
    assert mapping.top_level_keys[:2] == ["track", "auth"]


@pytest.mark.parametrize(
    "paths", [LOG_PATHS[:17], (*LOG_PATHS, "$.more"), ("artist", *LOG_PATHS[1:])]
)
def test_invalid_mapping_raises_before_reading_data(spark, tmp_path, paths):
    with pytest.raises(ValueError, match="JSON path"):
        read_log_source(
            spark,
            str(tmp_path / "absent"),
            write_file(tmp_path / "paths.json", {"jsonpaths": paths}),
        )
    with pytest.raises(ValueError, match="JSON path"):
        PathMapping.from_rows(
            STAGING_EVENTS, columns(spark, "column_no json_path", enumerate(paths, 1))
        )


@pytest.mark.parametrize(
    ("prefix", "covered"),
    [
        (
            "log/",
            [
                "log/01/2.json",
                "log/01/25/a b+c.json",
                "log/01/3/a.json",
                "log/[0]1/a.json",
            ],
        ),
        ("log/01/2", ["log/01/2.json", "log/01/25/a b+c.json"]),
        ("log/[0]", ["log/[0]1/a.json"]),
        ("logs", ["logs.json"]),
    ],
)
def test_read_records_matches_literal_prefix_recursively(
    spark, tmp_path, prefix, covered
):
    for name in [
        "log/01/2.json",
        "log/01/25/a b+c.json",
        "log/01/3/a.json",
        "log/[0]1/a.json",
        "logs.json",
        "log/01/_SUCCESS",
        "log/_temporary/0/_a",
    ]:
        write_file(tmp_path / name, "{}")
    records_df = read_records(spark, f"{tmp_path}/{prefix}", Framing.LINES)
    assert [
        path.split(f"{tmp_path}/")[1]
        for (path,) in collect_sorted_rows(records_df.select("file_path"))
    ] == covered


@pytest.mark.parametrize("read", [read_records, stream_records])
@pytest.mark.parametrize(
    ("prefix", "name", "named"),
    [
        ("a/", "a/_y.json", "_y.json"),
        ("a", "a/b/_d/z.json", "b/_d"),
        ("a/.", "a/.y", "a/.y"),
        ("", "a/b/c/.y", "c/.y"),
    ],
)
def test_hidden_files_raise_error_with_path(spark, tmp_path, read, prefix, name, named):
    for relative_path in ("a/x.json", name):
        write_file(tmp_path / relative_path, "{}")
    with pytest.raises(HiddenFilesError, match=named):
        read(spark, f"{tmp_path}/{prefix}", Framing.LINES)


def test_read_records_raises_when_no_files_match(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_records(spark, str(tmp_path / "absent"), Framing.LINES)


def test_whole_file_framing_reads_one_record_per_file_and_rejects_invalid_utf8(
    spark, tmp_path
):
    write_file(tmp_path / "a.json", "{", '"title": "Dawn"', "}")
    (tmp_path / "b.json").write_bytes(b'{"title": "\xff"}')
    source = JsonSource(
        read_records(spark, f"{tmp_path}/", Framing.WHOLE_FILE),
        PathMapping.by_name(STAGING_SONGS),
    )
    assert collect_sorted_rows(source.valid_rows().select("line_no", "title")) == [
        (1, "Dawn")
    ]
    assert collect_sorted_rows(source.rows().select("rejection.reason")) == [
        ("malformed",),
        (None,),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in "ab":
        write_file(tmp_path / f"{name}.json", *map(str, range(1, 501)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        numbered_lines = collect_sorted_rows(
            read_numbered_lines(spark, f"{tmp_path}/").select("line_no", "body")
        )
    assert numbered_lines == sorted([(n, str(n)) for n in range(1, 501)] * 2)
