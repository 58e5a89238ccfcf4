"""Tests that streaming queries produce the same results after recovering from a mid-batch failure."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from spinmart.schemas import STAGING_EVENTS
from spinmart.statements import load_statement
from spinmart.streaming import likes, loads, queries, runner, totals, visits
from tests.support import (
    assert_same_rows,
    make_table_df,
    run_sql,
    list_data_files,
    collect_sorted_rows,
    unreadable,
)


def run_until_idle(spark, writer, checkpoint_dir):
    runner.start(
        spark, writer.trigger(availableNow=True), str(checkpoint_dir), partitions=2
    ).awaitTermination()


@pytest.fixture
def every_batch_fails_once(monkeypatch, tmp_path):
    """Replay the input as two out-of-order micro-batches, each of which fails once after writing and is retried."""
    failed_batch_ids = set()

    def each_batch_with_failure(stream_df, write_batch, output_mode="append"):
        def write_then_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise ConnectionError("cut off before the checkpoint")

        return runner.each_batch(stream_df, write_then_fail_once, output_mode)

    def replay_with_retry(df, job):
        spark = df.sparkSession
        landing_dir = str(tmp_path / "landing")
        for batch_index in (0, 1):
            batch_df = df.filter(
                F.hash(monotonically_increasing_id()).bitwiseAND(1) == batch_index
            )
            batch_df.write.mode("append").parquet(landing_dir)
            stream_df = spark.readStream.schema(df.schema).parquet(landing_dir)
            with pytest.raises(StreamingQueryException, match="cut off"):
                run_until_idle(spark, job(stream_df), tmp_path / "progress")
            run_until_idle(spark, job(stream_df), tmp_path / "progress")

    for module in (likes, loads, totals, visits):
        monkeypatch.setattr(module, "each_batch", each_batch_with_failure)
    monkeypatch.setattr(queries, "replay", replay_with_retry)


@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if name.startswith("stream_")]
)
def test_batch_retry_is_idempotent(spark, awkward_folder, every_batch_fails_once, name):
    expected = run_sql(
        awkward_folder,
        load_statement("staged_facts" if name == "stream_songplay" else name),
    )
    assert_same_rows(
        getattr(queries, name)(spark, awkward_folder).drop("songplay_id"), expected
    )


def test_late_event_merges_visits_across_week_boundary(spark, warehouse):
    midnight = datetime(2021, 1, 4)
    half_hour = timedelta(minutes=30)
    event_rows = [
        {"user_id": 1, "ts": midnight + offset * half_hour, "page": "NextSong"}
        for offset in (-1, 1, 0)
    ]
    runner.replay(
        make_table_df(spark, STAGING_EVENTS, event_rows),
        lambda events: visits.track_visits(events, warehouse),
    )
    assert len(warehouse.marks(visits.VISITS, "stream-")) == 3
    visits_df = warehouse.read(visits.VISITS).select(visits.VISIT_COLUMNS)
    assert collect_sorted_rows(visits_df) == [
        (1, midnight - half_hour, midnight + half_hour, 3, 3)
    ]


def test_streaming_fact_load_writes_time_dimension_and_rejects(
    spark, warehouse, awkward_folder
):
    events_df, catalogue_df = (
        spark.read.parquet(f"{awkward_folder}/staging_{name}.parquet")
        for name in ("events", "songs")
    )
    runner.replay(
        events_df,
        lambda stream_df: loads.build_songplay(stream_df, catalogue_df, warehouse),
    )
    dimension_times, fact_times = (
        collect_sorted_rows(warehouse.read(name).select("start_time"))
        for name in ("time", "songplay")
    )
    assert dimension_times == fact_times
    n_joined_rows = run_sql(
        awkward_folder, load_statement("join_inner_two_keys")
    ).num_rows
    assert (
        warehouse.read("songplay").count() + warehouse.read("songplay__rejects").count()
        == n_joined_rows
    )


def pair_likes(events, warehouse):
    return likes.join_likes_to_plays(
        events.filter("page = 'NextSong'"), events.filter("page = 'Like'"), warehouse
    )


@pytest.mark.parametrize(
    ("job", "most_files"),
    [
        (totals.upsert_users, 1),
        (totals.hourly_plays, 2),
        (totals.trending_songs, 3),
        (visits.track_visits, 1),
        (pair_likes, 2),
    ],
)
def test_late_event_reads_and_writes_only_affected_partitions(
    spark, warehouse, tmp_path, job, most_files
):
    def ingest_events(rows):
        make_table_df(spark, STAGING_EVENTS, rows).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        stream_df = spark.readStream.schema(STAGING_EVENTS.schema).parquet(
            str(tmp_path / "landing")
        )
        run_until_idle(spark, job(stream_df, warehouse), tmp_path / "progress")

    base_play = {
        "page": "NextSong",
        "artist_name": "Aster",
        "song": "Dawn",
        "user_id": 1,
        "session_id": 1,
    }
    days = [datetime(2021, 1, 6) + timedelta(weeks=n) for n in range(6)]
    plays = [
        base_play | {"user_id": user_id, "ts": day}
        for user_id in range(6)
        for day in days
    ]
    ingest_events(plays + [play | {"page": "Like"} for play in plays])
    files_before = list_data_files(warehouse)
    user_hash = spark.range(1, 2).select(F.hash("id")).first()[0]
    affected_pattern = rf"/day=2021-01-0[56]/|end_week=2021-01-04/bucket={user_hash % 8}/|live_users/bucket={user_hash % 32}/"
    with unreadable(
        path for path in files_before if not re.search(affected_pattern, str(path))
    ):
        ingest_events([base_play | {"ts": days[0]}])
    assert 0 < len(list_data_files(warehouse) - files_before) <= most_files
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_large_batch_is_repartitioned_before_ranking(
    spark, warehouse, tmp_path, monkeypatch
):
    partition_counts = []
    original_top_rows = totals.top_rows

    def spy_top_rows(df, *args):
        if not df.isStreaming:
            partition_counts.append(df.rdd.getNumPartitions())
        return original_top_rows(df, *args)

    monkeypatch.setattr(totals, "top_rows", spy_top_rows)
    monkeypatch.setattr(totals, "_TASK_COUNTS", 5)
    base_play = {"page": "NextSong", "artist_name": "Aster", "ts": datetime(2021, 1, 6)}
    plays = [base_play | {"song": f"No. {n}"} for n in range(1, 31) for _ in range(n)]
    make_table_df(spark, STAGING_EVENTS, plays).write.parquet(str(tmp_path / "landing"))
    stream_df = spark.readStream.schema(STAGING_EVENTS.schema).parquet(
        str(tmp_path / "landing")
    )
    run_until_idle(
        spark, totals.trending_songs(stream_df, warehouse), tmp_path / "progress"
    )
    assert partition_counts == [6]
    trending_df = warehouse.read(totals.TRENDING_SONGS).select(
        "song_rank", "song", "n_plays"
    )
    assert collect_sorted_rows(trending_df) == [
        (rank, f"No. {31 - rank}", 31 - rank) for rank in range(1, 11) for _ in range(4)
    ]
