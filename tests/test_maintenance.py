"""Tests that maintenance jobs are idempotent and safe to restart."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from spinmart.maintenance import (
    accounts,
    archive,
    catalogue,
    compaction,
    events,
    facts,
    queries,
    recovery,
    users,
)
from spinmart.maintenance.withdrawal import roll_back_delivery
from spinmart.plans import etl
from spinmart.plans.inserts import insert
from spinmart.plans.star import build_song_rows, build_time_rows
from spinmart.plans.time_layout import store_facts
from spinmart.schemas import SONGPLAY, STAGING_EVENTS, STAGING_SONGS, TIME
from spinmart.sources.dataset import Dataset
from spinmart.sources.delivery import Delivery
from spinmart.sources.json_records import JsonSource
from spinmart.sources.warehouse import Warehouse
from tests.support import (
    assert_stored_in_order,
    cut_off,
    make_table_df,
    make_json_source,
    run_sql,
    list_data_files,
    collect_table_contents,
    collect_sorted_rows,
)


@pytest.fixture
def data(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


def twice(job, read_result):
    """Run ``job`` twice and return the output of ``read_result`` after each run."""
    results = []
    for _ in range(2):
        job()
        results.append(read_result())
    return results


def insert_facts_and_time(warehouse, facts_df):
    store_facts(warehouse, facts_df)
    insert(warehouse, TIME, build_time_rows(facts_df))


def assert_time_matches_facts(warehouse):
    assert collect_sorted_rows(warehouse.read("time")) == collect_sorted_rows(
        build_time_rows(warehouse.read("songplay"))
    )


def test_upsert_users_is_idempotent(data, warehouse):
    warehouse.append("users", data.users)
    first, second = twice(
        lambda: users.upsert_users(warehouse, data.events),
        lambda: collect_sorted_rows(warehouse.read("current_users").drop("origin")),
    )
    assert first == second != []


def test_merge_catalogue_is_idempotent_for_songs_and_rejects(data, warehouse):
    warehouse.append("songs", build_song_rows(data.catalogue))
    first, second = twice(
        lambda: catalogue.merge_catalogue(warehouse, data.raw_catalogue()),
        lambda: (
            collect_sorted_rows(warehouse.read("current_songs").drop("outcome")),
            collect_sorted_rows(
                warehouse.read("current_songs__rejects").select("rejection.reason")
            ),
        ),
    )
    assert first == second
    assert set(first[1]) == {("bad_number",), ("malformed",), ("missing_value",)}


def test_backfill_is_idempotent_and_assigns_unique_ids(data, warehouse):
    warehouse.append("songplay", data.facts)
    first, second = twice(
        lambda: facts.backfill(
            warehouse, data.events, data.catalogue, data.raw_catalogue()
        ),
        lambda: collect_sorted_rows(warehouse.read("songplay").select("songplay_id")),
    )
    assert first == second
    assert len(set(first)) == len(first) > data.facts.count()


def test_deduplicate_fact_table_is_idempotent(data, warehouse):
    insert_facts_and_time(warehouse, data.facts)
    first, second = twice(
        lambda: facts.deduplicate_fact_table(warehouse),
        lambda: collect_sorted_rows(warehouse.read("songplay")),
    )
    assert first == second
    assert sum(row[-1] for row in first) == data.facts.count() > len(first)
    assert_time_matches_facts(warehouse)


def test_recovers_only_plays_with_unambiguous_matches(spark):
    song_titles = [("SO1", "Dawn"), ("SO2", "Dusk"), ("SO3", "DUSK")]
    songs = [
        {"artist_id": "AR1", "artist_name": "Aster", "song_id": song_id, "title": title}
        for song_id, title in song_titles
    ]
    songs.append(
        {"artist_id": "AR0", "artist_name": "Other", "song_id": "SO1", "title": "Else"}
    )
    plays = [
        ("matched", 1, 1, "Dawn"),
        ("anonymous", None, 1, "Dawn"),
        ("anonymous and alone", None, 2, "Dawn"),
        ("respelt", 1, 1, " dawn"),
        ("ambiguous", 1, 1, "dusk"),
        ("both", None, 1, "dawn"),
        ("unnamed", None, 1, None),
    ]
    base_event = {
        "page": "NextSong",
        "artist_name": "Aster",
        "ts": datetime(2021, 1, 1),
    }
    event_rows = [
        base_event | dict(zip(("location", "user_id", "session_id", "song"), play))
        for play in plays
    ]
    recovered = recovery.recovered_facts(
        make_table_df(spark, STAGING_EVENTS, event_rows),
        make_table_df(spark, STAGING_SONGS, songs),
    )
    assert collect_sorted_rows(
        recovered.select("location", "user_id", "song_id", "artist_id", "recovered_by")
    ) == [
        ("anonymous", 1, "SO1", "AR1", "session"),
        ("both", 1, "SO1", "AR1", "session and spelling"),
        ("respelt", 1, "SO1", "AR1", "spelling"),
    ]


def test_merge_late_events_writes_only_partitions_with_new_rows(spark, warehouse):
    existing_events = [
        {"user_id": 1, "ts": datetime(1970, 1, day)} for day in (1, 1, 2, 3)
    ]
    events.append_events(
        warehouse, make_table_df(spark, STAGING_EVENTS, existing_events)
    )
    files_before = set(warehouse.read("events_by_day").inputFiles())
    # The last line is intentionally malformed.
    late_events = make_json_source(
        spark,
        STAGING_EVENTS,
        ['{"userId":1,"ts":0}'] + ['{"userId":2,"ts":86400000}'] * 2 + ["{"],
    )
    first, second = twice(
        lambda: events.merge_late_events(warehouse, late_events),
        lambda: set(warehouse.read("events_by_day").inputFiles()),
    )
    assert files_before < first == second
    assert [path.split("/")[-2] for path in first - files_before] == [
        "event_day=1970-01-02"
    ]
    assert (
        warehouse.read("events_by_day").count(),
        warehouse.read("events_by_day__rejects").count(),
    ) == (5, 1)


def test_republishing_month_overwrites_only_that_partition(data, warehouse):
    in_march = month("start_time") == 3
    facts.publish_wide_facts(warehouse, data.facts, data.users, data.catalogue)
    facts.publish_wide_facts(
        warehouse,
        data.facts.filter(in_march & (col("user_id") == 7)),
        data.users,
        data.catalogue,
    )
    expected = data.facts.filter(~in_march | (col("user_id") == 7))
    assert collect_sorted_rows(
        facts.read_wide_facts(warehouse).select("songplay_id")
    ) == collect_sorted_rows(expected.select("songplay_id"))


def test_compaction_is_idempotent_and_splits_by_target_size(
    spark, small_folder, warehouse
):
    files = Dataset(spark, small_folder).song_files
    first, second = twice(
        lambda: compaction.compact_files(warehouse, files, bundle_bytes=60_000),
        lambda: sorted(warehouse.read("song_bundles").inputFiles()),
    )
    total_bytes = warehouse.read("song_bundles").agg(F.sum("n_bytes")).first()[0]
    assert first == second
    assert len(first) == -(-total_bytes // 60_000) > 1


def test_erasure_completes_after_account_closure_events_are_deleted(
    spark, warehouse, tmp_path
):
    event_rows = [
        {"user_id": 1, "page": "Close Account"},
        {"user_id": 1},
        {"user_id": 2},
        {"page": "Close Account"},
    ]
    warehouse.append("staging_events", make_table_df(spark, STAGING_EVENTS, event_rows))
    events.append_events(warehouse, warehouse.read("staging_events"))
    warehouse.append("users", spark.range(1, 3).toDF("user_id"))
    required_fields = {
        "start_time": datetime(2020, 1, 1),
        "song_id": "SO1",
        "artist_id": "AR1",
    }
    insert(
        warehouse,
        SONGPLAY,
        make_table_df(
            spark, SONGPLAY, [required_fields | {"user_id": 1}, {"user_id": 1}]
        ),
    )

    accounts.erase_closed_accounts(warehouse, ["staging_events"])
    deleted_counts = dict(
        collect_sorted_rows(
            accounts.erase_closed_accounts(warehouse).select("table_name", "n_deleted")
        )
    )
    assert deleted_counts == {
        "staging_events": 0,
        "events_by_day": 2,
        "songplay": 1,
        "songplay__rejects": 1,
        "users": 1,
    }
    files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if accounts.CLOSED_ACCOUNTS not in path.parts
    ]
    assert {
        user
        for path in files
        for user in pq.ParquetFile(path).read()["user_id"].to_pylist()
    } == {2, None}


def test_erasure_preserves_unaffected_files_and_sort_order(
    spark, no_broadcast, warehouse, small_folder
):
    past_facts = Dataset(spark, small_folder).facts
    insert_facts_and_time(warehouse, past_facts)
    closed_user_id = (
        past_facts.groupBy("user_id")
        .count()
        .filter("count > 5")
        .orderBy("count", "user_id")
        .first()
        .user_id
    )
    warehouse.append(
        "staging_events",
        make_table_df(
            spark,
            STAGING_EVENTS,
            [{"user_id": closed_user_id, "page": "Close Account"}],
        ),
    )
    files_before = list_data_files(warehouse, "songplay")
    unaffected_files = {
        path
        for path in files_before
        if closed_user_id not in pq.ParquetFile(path).read()["user_id"].to_pylist()
    }

    accounts.erase_closed_accounts(warehouse)
    assert (
        files_before & list_data_files(warehouse, "songplay")
        == unaffected_files
        != set()
    )
    assert collect_sorted_rows(warehouse.read("songplay")) == collect_sorted_rows(
        past_facts.filter(col("user_id") != closed_user_id)
    )
    assert_stored_in_order(min(unaffected_files).parents[2], "start_time")
    assert_time_matches_facts(warehouse)


def test_archiving_resumes_after_failures_and_ids_are_not_reused(
    spark, warehouse, small_folder
):
    past_facts = Dataset(spark, small_folder).facts
    past_facts = past_facts.withColumn("songplay_id", 10**9 - col("songplay_id"))
    insert_facts_and_time(warehouse, past_facts)
    cutoff = collect_sorted_rows(past_facts.select("start_time"))[3000][0]
    for table in ("songplay", "time"):
        with cut_off(warehouse, "rewrite", table):
            archive.archive_facts(warehouse, warehouse, cutoff)
    archive.archive_facts(warehouse, warehouse, cutoff)
    assert collect_sorted_rows(warehouse.read("songplay")) == [
        row for row in collect_sorted_rows(past_facts) if row[1] >= cutoff
    ]
    assert collect_sorted_rows(warehouse.read(archive.ARCHIVED_FACTS)) == [
        row for row in collect_sorted_rows(past_facts) if row[1] < cutoff
    ]
    assert_stored_in_order(
        min(list_data_files(warehouse, "songplay")).parents[2], "start_time"
    )
    assert_time_matches_facts(warehouse)

    insert(warehouse, SONGPLAY, past_facts.limit(1), batch_id="later")
    assert (
        warehouse.read_batch("songplay", "later").first().songplay_id
        == max(collect_sorted_rows(past_facts))[0] + 1
    )


def test_resumed_rollback_matches_rebuild_from_remaining_deliveries(
    spark, warehouse, small_folder
):
    delivery = Dataset(spark, small_folder).delivery()
    day = date(2021, 1, 28)
    etl.run_etl(warehouse, delivery)
    facts_before = set(collect_sorted_rows(warehouse.read("songplay")))
    for table in ("time", "staging_songs"):
        with cut_off(warehouse, "rewrite", table):
            roll_back_delivery(warehouse, day)
    roll_back_delivery(warehouse, day)
    assert (
        collect_sorted_rows(roll_back_delivery(warehouse, day).select("n_removed"))
        == [(0,)] * 7
    )

    filtered_sources = [
        JsonSource(
            source.records.filter(f"date(delivered_at) != '{day}'"), source.mapping
        )
        for source in delivery
    ]
    rebuilt = Warehouse.scratch(spark)
    etl.run_etl(rebuilt, Delivery(*filtered_sources))
    assert collect_table_contents(warehouse) == collect_table_contents(rebuilt)
    assert set(collect_sorted_rows(warehouse.read("songplay"))) < facts_before


def test_sampling_keeps_all_rows_of_sampled_users(spark, small_folder):
    counts_by_user = run_sql(
        small_folder,
        """SELECT user_id, count(e), count(f), count(u) FROM (
               SELECT user_id, 1 AS e FROM staging_events
               UNION ALL BY NAME SELECT user_id, 1 AS f FROM past_songplay
               UNION ALL BY NAME SELECT user_id, 1 AS u FROM past_users
           ) WHERE user_id IS NOT NULL GROUP BY user_id""",
    )
    assert (
        set()
        < set(collect_sorted_rows(queries.sample_users(spark, small_folder)))
        < set(collect_sorted_rows(counts_by_user))
    )


@pytest.mark.parametrize("step", [1, 10, 2**32])
def test_sample_rate_is_independent_of_id_pattern(spark, step):
    sampled_users = (
        spark.range(0, 10_000 * step, step)
        .toDF("user_id")
        .filter(accounts.is_sampled(10))
    )
    assert sampled_users.count() == pytest.approx(1000, abs=120)
