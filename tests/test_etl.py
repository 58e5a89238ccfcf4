"""Tests for the batch ETL job that loads JSON files into the star schema."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from spinmart import cli
from spinmart.maintenance.accounts import erase_closed_accounts
from spinmart.plans import etl, queries, star, steps, strict, time_layout
from spinmart.plans.folder_sync import LEDGER_TABLE, sync_catalogue
from spinmart.plans.incremental import extend_star
from spinmart.plans.inserts import RejectedRowError, insert, read_quarantine
from spinmart.schemas import ALL_TABLES, SONGPLAY, SONGS, STAGING_EVENTS, USERS
from spinmart.session import temporary_settings
from spinmart.sources.dataset import Dataset
from spinmart.sources.delivery import read_catalogue_source, read_delivery
from spinmart.sources.warehouse import Warehouse
from tests.golden import EXPECTED_ROW_COUNTS, play, write_source_files
from tests.support import (
    assert_stored_in_order,
    cut_off,
    get_physical_plan,
    count_scanned_rows,
    list_data_files,
    collect_table_contents,
    collect_sorted_rows,
    unreadable,
    write_file,
)

ANONYMOUS_PLAY = play("Aster", "Dawn", 1541289599999, "")
TABLE_NAMES = [table.name for table in ALL_TABLES]


@pytest.fixture
def deliver(spark, tmp_path):
    return lambda **kwargs: read_delivery(
        spark, *write_source_files(tmp_path / "delivery", **kwargs)
    )


@pytest.fixture
def many_files(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def get_row_counts(warehouse):
    return {
        name: warehouse.read(name).count() if warehouse.exists(name) else 0
        for name in TABLE_NAMES
    }


def test_etl_builds_expected_star_schema(warehouse, deliver):
    etl.run_etl(warehouse, deliver(), strict=True)
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS
    facts = warehouse.read("songplay").select("user_id", "song_id")
    assert collect_sorted_rows(facts) == [
        (1, "SO1"),
        (1, "SO2"),
        (1, "SO3"),
        (2, "SO4"),
        (3, "SO1"),
    ]
    assert [row[-1] for row in collect_sorted_rows(warehouse.read("songs"))] == [
        219,
        100,
        305,
        90,
        None,
    ]
    assert collect_sorted_rows(warehouse.read("time")) == [
        (datetime(2018, 11, 3, 23, 59, 59, 999000), 23, 3, 44, 11, 2018, 6),
        (datetime(2018, 11, 4), 0, 4, 44, 11, 2018, 0),
        (datetime(2018, 11, 4), 0, 4, 44, 11, 2018, 0),
        (datetime(2018, 12, 31, 12), 12, 31, 1, 12, 2018, 1),
        (datetime(2021, 1, 1), 0, 1, 53, 1, 2021, 5),
    ]


def test_load_compacts_small_files_into_one(spark, warehouse, tmp_path):
    for i in range(200):
        write_file(tmp_path / f"songs/{i}.json", {"song_id": f"SO{i}"})
    etl.load_source(warehouse, read_catalogue_source(spark, str(tmp_path / "songs")))
    staged_songs = warehouse.read("staging_songs")
    assert (staged_songs.count(), len(staged_songs.inputFiles())) == (200, 1)


def test_reset_schema_empties_only_etl_tables(spark, warehouse, deliver):
    etl.run_etl(warehouse, deliver(more_log=[ANONYMOUS_PLAY]))
    warehouse.append("other", spark.range(3))
    spark.range(3).write.saveAsTable(warehouse.qualified("users_rejects"))
    for _ in range(2):
        etl.reset_schema(warehouse)
    assert set(get_row_counts(warehouse).values()) == {0}
    assert read_quarantine(warehouse, SONGPLAY).isEmpty()
    assert (
        warehouse.read("other").count() == warehouse.read("users_rejects").count() == 3
    )


def test_ddl_steps_report_catalog_metadata(spark, small_folder):
    metadata = collect_sorted_rows(queries.reset_schema(spark, small_folder))
    assert len(metadata) == 58
    assert {row[-1] for row in metadata} == {0}
    assert sum(row[-2] for row in metadata) == 10
    assert ("songplay", 2, "start_time", "timestamp", True, 0) in metadata
    assert ("artists", 4, "latitude", "decimal(7,4)", False, 0) in metadata

    data = Dataset(spark, small_folder)
    for step, table_name, df in (
        (steps.create_table, "staging_songs", data.catalogue),
        (steps.drop_table, "users", data.users),
    ):
        metadata = step(spark, small_folder).select("table_name", "n_rows")
        assert collect_sorted_rows(metadata) == [(table_name, df.count())] * len(
            df.columns
        )


# The malformed line below is synthetic test data.
@pytest.mark.parametrize(
    ("more", "failing_table", "message"),
    [
        ({"more_log": ["{bad"]}, "staging_events", r"malformed, file .*b\.json"),
        (
            {"more_songs": [{"artist_latitude": 1000.0}]},
            "staging_songs",
            "column artist_latitude",
        ),
        ({"more_log": [ANONYMOUS_PLAY]}, "songplay", "column user_id"),
        (
            {"more_log": [play("Aster", "Dawn", None, 1)]},
            "songplay",
            "column start_time",
        ),
        ({"more_songs": [{"song_id": "SO6"}]}, "songs", "column artist_id"),
    ],
)
def test_strict_run_stops_at_first_failed_step(
    warehouse, deliver, more, failing_table, message
):
    with pytest.raises(RejectedRowError, match=message):
        etl.run_etl(warehouse, deliver(**more), run_id="monday", strict=True)
    preceding_tables = TABLE_NAMES[: TABLE_NAMES.index(failing_table)]
    assert etl.list_committed_steps(warehouse, "monday") == preceding_tables
    assert [
        name for name, n_rows in get_row_counts(warehouse).items() if n_rows
    ] == preceding_tables


def test_strict_build_reports_status_of_every_step(warehouse, deliver):
    etl.load_staging(warehouse, deliver(more_songs=[{"song_id": "SO6"}]))
    assert collect_sorted_rows(strict.build_star_strictly(warehouse)) == [
        (1, "songplay", "committed", 5, 0, 5),
        (2, "users", "committed", 5, 0, 5),
        (3, "songs", "failed", 6, 1, 0),
        (4, "artists", "skipped", 4, 1, 0),
        (5, "time", "skipped", 5, 0, 0),
    ]


@pytest.mark.parametrize("cut_off_in", ["staging_events", "songplay", "time"])
def test_run_resumes_after_failed_commit_without_data_loss_or_duplicates(
    spark, warehouse, deliver, monkeypatch, cut_off_in
):
    delivery = deliver(more_log=[{"status": "none"}, ANONYMOUS_PLAY])
    original_commit = warehouse.commit

    def commit_or_fail(name, batch_id, folder):
        if name == cut_off_in:
            raise ConnectionError
        original_commit(name, batch_id, folder)

    monkeypatch.setattr(warehouse, "commit", commit_or_fail)
    with pytest.raises(ConnectionError):
        etl.run_etl(warehouse, delivery, run_id="monday")
    assert warehouse.read(cut_off_in).isEmpty()

    reopened = Warehouse(spark, f"{warehouse.database}_again", str(warehouse.root))
    for _ in range(2):
        etl.run_etl(reopened, delivery, run_id="monday")
    assert get_row_counts(reopened) == EXPECTED_ROW_COUNTS | {"staging_events": 9}
    assert collect_sorted_rows(
        read_quarantine(reopened, STAGING_EVENTS).select("rejection.body")
    ) == [('{"status": "none"}',)]
    assert collect_sorted_rows(
        read_quarantine(reopened, SONGPLAY).select(
            "songplay_id", "rejection.column_name"
        )
    ) == [(None, "user_id")]


def test_run_stops_after_specified_table(warehouse, deliver):
    run_id = etl.run_etl(warehouse, deliver(), stop_after="songplay")
    assert etl.list_committed_steps(warehouse, run_id) == TABLE_NAMES[:3]


def test_inserted_and_quarantined_songs_reconcile_with_source(
    spark, warehouse, awkward_folder
):
    catalogue = Dataset(spark, awkward_folder).catalogue
    insert(warehouse, SONGS, catalogue)
    all_songs = warehouse.read("songs").union(
        read_quarantine(warehouse, SONGS).drop("rejection")
    )
    assert collect_sorted_rows(all_songs) == collect_sorted_rows(
        catalogue.select(*SONGS.columns)
    )


@pytest.mark.parametrize("consecutive_ids", [False, True])
def test_facts_are_stored_in_time_order_with_unique_ids(
    spark, warehouse, tmp_path, small_folder, many_files, consecutive_ids
):
    facts = Dataset(spark, small_folder).facts
    insert(warehouse, SONGPLAY, facts, consecutive_ids=consecutive_ids)
    assert_stored_in_order(tmp_path, "start_time")
    insert(warehouse, SONGPLAY, facts, consecutive_ids=consecutive_ids)
    ids = {
        songplay_id
        for (songplay_id,) in collect_sorted_rows(
            warehouse.read("songplay").select("songplay_id")
        )
    }
    assert (len(ids), min(ids)) == (2 * facts.count(), 0)
    assert not consecutive_ids or max(ids) == len(ids) - 1


def test_users_are_sorted_by_level_across_more_files_than_levels(
    spark, warehouse, tmp_path, small_folder, many_files
):
    insert(warehouse, USERS, Dataset(spark, small_folder).users.repartition(16))
    assert_stored_in_order(tmp_path, "level")
    assert len(warehouse.read("users").inputFiles()) == 8


def test_read_time_range_prunes_month_partitions(
    spark, warehouse, tmp_path, small_folder, many_files
):
    time_layout.store_facts(warehouse, Dataset(spark, small_folder).facts)
    assert_stored_in_order(tmp_path, "start_time")
    with unreadable(
        path
        for path in list_data_files(warehouse)
        if "play_month=2020-09-01" not in path.parts
    ):
        september = time_layout.read_time_range(warehouse, *queries.REPORTING_MONTH)
        assert {row.start_time.month for row in september.collect()} == {9}
    assert "PushedFilters: [IsNotNull(play_day)" in get_physical_plan(september)


def test_read_day_skips_most_rows_of_etl_fact_table(spark, warehouse, small_folder):
    etl.run_etl(warehouse, Dataset(spark, small_folder).delivery())
    facts = warehouse.read("songplay")
    day_facts = time_layout.read_day(warehouse, date(2021, 2, 3))
    assert (
        collect_sorted_rows(day_facts)
        == collect_sorted_rows(facts.filter("date(start_time) = '2021-02-03'"))
        != []
    )
    assert count_scanned_rows(day_facts) < facts.count() / 5


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("consecutive_ids", [False, True])
def test_catalogue_join_is_evaluated_once(
    spark, warehouse, small_folder, threshold, consecutive_ids
):
    data = Dataset(spark, small_folder)
    n_evaluated = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda song_id, user_id: n_evaluated.add(1) is None, "boolean"
    ).asNondeterministic()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        facts = star.build_songplay_rows(data.events, data.catalogue).filter(
            counting_udf("song_id", "user_id")
        )
        insert(
            warehouse,
            SONGPLAY,
            facts,
            consecutive_ids=consecutive_ids,
            rows_like=star.select_play_times(data.events),
        )
    assert (
        n_evaluated.value
        == warehouse.read("songplay").count()
        + read_quarantine(warehouse, SONGPLAY).count()
    )


@pytest.mark.parametrize("stop_at", ["songplay", "time"])
def test_incremental_run_resumed_after_erasure_matches_full_rebuild(
    spark, warehouse, tmp_path, deliver, stop_at
):
    etl.run_etl(warehouse, deliver())
    extra_events = [
        {"page": "Close Account", "userId": 1},
        play("Aster", "Dusk", 1541289600000, 2),
    ]
    second_delivery = read_delivery(
        spark, *write_source_files(tmp_path / "second", more_log=extra_events)
    )
    with cut_off(warehouse, "commit", stop_at):
        extend_star(warehouse, second_delivery, run_id="tuesday", strict=True)
    erase_closed_accounts(warehouse)
    extend_star(warehouse, second_delivery, run_id="tuesday")

    rebuilt = Warehouse.scratch(
        spark, **{name: warehouse.read(name) for name in TABLE_NAMES[:2]}
    )
    etl.build_star(rebuilt)
    assert collect_table_contents(warehouse) == collect_table_contents(rebuilt)
    assert warehouse.read("songplay").count() == 12


def test_incremental_run_does_not_read_facts_or_unrelated_log_batches(
    spark, warehouse, tmp_path
):
    def run_incremental_load(day, events, songs):
        mapping = write_source_files(tmp_path / "golden")[1]
        files = write_file(tmp_path / day / "log.json", *events), write_file(
            tmp_path / day / "song.json", *songs
        )
        extend_star(
            warehouse, read_delivery(spark, files[0], mapping, files[1]), run_id=day
        )

    song = {
        "song_id": "SO1",
        "title": "Dawn",
        "artist_id": "AR1",
        "artist_name": "Aster",
    }
    run_incremental_load("monday", [play("Aster", "Dawn", 1, 1)], [song])
    run_incremental_load("tuesday", [play("Aster", "Dusk", 2, 2)], [])
    with unreadable(
        list_data_files(warehouse, "songplay")
        | list_data_files(warehouse, "staging_events/batch_id=monday")
    ):
        run_incremental_load(
            "wednesday", [], [song | {"song_id": "SO2", "title": "Dusk"}]
        )
    assert collect_sorted_rows(
        warehouse.read("songplay").select("songplay_id", "song_id")
    ) == [(0, "SO1"), (1, "SO2")]


def test_sync_records_each_file_once_and_skips_processed_files(warehouse, tmp_path):
    folder = tmp_path / "the 100% songs"
    # Two of these files are intentionally malformed.
    contents = {
        "_a/.b.json": b'{\n"song_id": "SO1"}',
        "c.gz": b"{}",
        "d/e/f": b"",
        "g": b"{",
        "h": b'{"title":"\xff"}',
    }
    for name, content in contents.items():
        Path(write_file(folder / name)).write_bytes(content)
    with cut_off(warehouse, "append", LEDGER_TABLE):
        sync_catalogue(warehouse, str(folder))
    write_file(folder / "late.json", {"song_id": "SO1"})
    with unreadable(folder / name for name in contents):
        ledgers = [
            collect_sorted_rows(sync_catalogue(warehouse, str(folder)).drop("title"))
            for _ in range(3)
        ]
    assert (
        ledgers[1] == ledgers[2] == [*ledgers[0], ("late.json", 2, 18, "loaded", "SO1")]
    )
    assert ledgers[0] == [
        ("_a/.b.json", 1, 19, "loaded", "SO1"),
        ("c.gz", 1, 2, "loaded", None),
        ("d/e/f", 1, 0, "blank", None),
        ("g", 1, 1, "invalid", None),
        ("h", 1, 13, "invalid", None),
    ]
    assert collect_sorted_rows(warehouse.read("staging_songs").select("song_id")) == [
        ("SO1",),
        ("SO1",),
        (None,),
    ]
    assert collect_sorted_rows(
        warehouse.read("staging_songs__rejects").select("rejection.file_path")
    ) == [("g",), ("h",)]


def test_cli_runs_jobs(warehouse, tmp_path, capsys):
    log, mapping, catalogue = write_source_files(
        tmp_path / "delivery", more_log=[{"method": "POST"}]
    )
    db_args = ["--database", warehouse.database]
    source_args = ["--log", log, "--mapping", mapping, "--catalogue", catalogue]
    assert cli.main(["reset", *db_args]) == 0
    assert cli.main(["etl", *db_args, *source_args, "--strict"]) == 1
    assert cli.main(["extend", *db_args, *source_args]) == 0
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS

    assert cli.main(["day", *db_args, "--day", "2018-12-31"]) == 0
    assert "Béla" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "archive",
                *db_args,
                "--archive",
                warehouse.database,
                "--cutoff",
                "2019-01-01",
            ]
        )
        == 0
    )
    assert warehouse.read("time").count() == 1
    delivery_day = warehouse.read_placed("staging_songs").first().delivery_day
    assert cli.main(["withdraw", *db_args, "--day", str(delivery_day)]) == 0
    assert set(get_row_counts(warehouse).values()) == {0}
    assert cli.main(["sync", *db_args, "--folder", catalogue]) == 0
    assert warehouse.read("staging_songs").count() == 5

    assert cli.main(["errors", *db_args, *source_args]) == 0
    assert collect_sorted_rows(
        warehouse.read("load_errors").select("line_no", "column_name")
    ) == [(5, "method")]
    assert cli.main(["counts", *db_args]) == cli.main(["list"]) == 0
    assert "weekly_song_chart" in capsys.readouterr().out

    follow_args = [
        "follow",
        *db_args,
        *source_args[:4],
        "--checkpoint",
        str(tmp_path / "progress"),
        "--once",
    ]
    assert cli.main(follow_args) == 0
    write_file(Path(log) / "2022/c.json", ANONYMOUS_PLAY)
    assert cli.main(follow_args) == 0
    assert warehouse.read("landed_events").count() == 9
