"""Tests that skew-safe operators match their standard Spark equivalents and distribute hot keys across partitions."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    last,
    lit,
    spark_partition_id,
    when,
)

from spinmart.operators.basics import distinct_except, explode_range, build_date_filter
from spinmart.operators.hot_keys import HotKeys
from spinmart.operators.joins import popular_join, skew_join
from spinmart.operators.ordering import (
    KeyRanges,
    range_partition_and_sort,
    sort_with_consecutive_ids,
)
from spinmart.operators.ranking import top_rows
from spinmart.operators.timeline import (
    first_after,
    max_before,
    last_before,
    with_running_aggregates,
    asof_join_nearest,
    sum_before,
)
from spinmart.plans.star import build_songplay_rows
from spinmart.session import temporary_settings
from spinmart.sources.dataset import Dataset
from tests.support import columns, get_physical_plan, collect_sorted_rows


@pytest.fixture
def unmerged_partitions(spark, no_broadcast):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def make_skewed_df(spark, n_rows=30_000, hot_key=0):
    """Return a DataFrame in which a third of the rows have the hot key and some have a null key."""
    key = when(col("id") % 3 == 0, hot_key).when(col("id") % 100 != 1, col("id") % 5000)
    return spark.range(0, n_rows, numPartitions=32).withColumn("key", key)


def get_max_partition_share(df):
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, no_broadcast, how):
    left = make_skewed_df(spark)
    right = spark.range(4000).select(
        (col("id") % 3000).alias("key"), col("id").alias("value")
    )
    assert collect_sorted_rows(
        skew_join(left, right, ["key"], how)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_skew_join_supports_salting_both_sides(spark, no_broadcast):
    left = make_skewed_df(spark, 1500)
    right = make_skewed_df(spark, 900).withColumnRenamed("id", "value")
    salted_df = skew_join(left, right, ["key"], right_skewed=True)
    assert "_right_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left.join(right, "key")
    )


def test_popular_join_matches_standard_join_without_shuffling_hot_keys(
    spark, no_broadcast
):
    left = make_skewed_df(spark).union(make_skewed_df(spark, 3000, hot_key=7))
    right = spark.range(4050).selectExpr(
        "if(id < 4000, nullif(id % 3000, 5), 7) AS key", "id AS value"
    )
    joined_df = popular_join(left, right, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "key")
    )

    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tagged_df = popular_join(
            make_skewed_df(spark).withColumn("task", spark_partition_id()),
            right,
            ["key"],
        )
        rows = collect_sorted_rows(
            tagged_df.select("key", col("task") == spark_partition_id())
        )
    assert {same_partition for key, same_partition in rows if key == 0} == {True}


def test_duplicate_hot_key_rows_are_distributed_across_partitions(
    spark, unmerged_partitions
):
    duplicates_df = make_skewed_df(spark).drop("id")
    right = spark.range(5000).toDF("key")
    assert get_max_partition_share(duplicates_df.join(right, "key")) > 0.33
    assert get_max_partition_share(skew_join(duplicates_df, right, ["key"])) < 0.22
    assert (
        get_max_partition_share(range_partition_and_sort(duplicates_df, ["key"])) < 0.22
    )


def test_key_ranges_split_hot_key_and_overlap_only_at_boundaries(spark):
    df = spark.range(0, 300_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 150000, nullif(id, 1)) AS key"
    )
    partitioned_df = KeyRanges.of(df, col("key")).deal(df, col("key"))
    partition_stats = collect_sorted_rows(
        partitioned_df.groupBy(spark_partition_id()).agg(
            F.min("key"), F.max("key"), count("*")
        )
    )
    bounds = [
        bound
        for _, min_key, max_key, _ in partition_stats
        for bound in (min_key, max_key)
    ]
    assert bounds == sorted(bounds) and len(partition_stats) == 8
    assert (
        sum(stats[-1] for stats in partition_stats) == 300_000
        and get_max_partition_share(partitioned_df) < 0.22
    )


def test_no_hot_keys_detected_in_uniform_or_empty_input(spark):
    assert HotKeys.find(spark.range(100_000), ["id"]) is None
    assert HotKeys.find(spark.range(0), ["id"]) is None


def test_skew_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="full"):
        skew_join(df, df, ["id"], "full")
    with pytest.raises(TypeError, match="same types"):
        skew_join(df, df.select(col("id").cast("int")), ["id"])


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions_across_slices(spark, keys):
    value = when(col("id") % 97 < 5, F.hash("id") % 100)
    df = (
        make_skewed_df(spark, 6000)
        .dropna()
        .select("key", (col("id") - 3000).alias("at"), value.alias("value"))
    )
    value = col("value")
    aggregates = {
        "a": sum_before(value),
        "b": max_before(value),
        "c": last_before(value),
        "d": first_after(value),
    }
    actual_df = with_running_aggregates(df, keys, width=40, **aggregates)

    window = Window.partitionBy(*keys).orderBy("at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, 6000)
    expected_cols = [
        coalesce(F.sum(value).over(preceding), lit(0)),
        F.max(value).over(preceding),
    ]
    expected_cols += [
        last(value, True).over(preceding),
        first(value, True).over(following),
    ]
    assert "_slice" in get_physical_plan(actual_df)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.select("*", *expected_cols)
    )


def test_asof_join_nearest_matches_brute_force(spark):
    rng = random.Random(0)
    candidates = [
        (rng.randrange(3), rng.randrange(-200, 200, 2), rng.randrange(9))
        for _ in range(150)
    ]
    probes = {(rng.randrange(4), rng.randrange(-250, 250)) for _ in range(600)}
    expected = []
    for key, ts in probes:
        if matches := [
            (abs(other_ts - ts), value)
            for other_key, other_ts, value in candidates
            if other_key == key
        ]:
            expected.append((key, ts, *reversed(min(matches))))
    actual_df = asof_join_nearest(
        columns(spark, "key at", probes),
        columns(spark, "key at value", candidates),
        ["key"],
        width=7,
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_consecutive_ids_follow_sort_order_across_partitions(
    spark, unmerged_partitions
):
    numbered_rows = collect_sorted_rows(
        sort_with_consecutive_ids(
            make_skewed_df(spark).dropna(), ["key"], "no", first=5, step=2
        ).select("no", "key")
    )
    ids, keys = map(list, zip(*numbered_rows))
    assert ids == list(range(5, 5 + 2 * len(ids), 2))
    assert keys == sorted(keys)


def test_explode_range_emits_every_value_in_inclusive_range(spark):
    ranges = [(0, -1), (3, 3), (0, 9), (0, 10), (5, 47)]
    exploded_df = explode_range(
        columns(spark, "low high", ranges), "n", col("low"), col("high"), run_length=10
    )
    assert collect_sorted_rows(exploded_df) == sorted(
        (low, high, n) for low, high in ranges for n in range(low, high + 1)
    )


def test_distinct_except_treats_nulls_as_equal(spark):
    df = columns(spark, "a b", [(1, None), (2, None), (2, None), (3, "x")])
    assert collect_sorted_rows(distinct_except(df, df.filter("a <> 2"))) == [(2, None)]


def test_date_filter_keeps_null_dates(spark):
    df = columns(spark, "n day", [(1, date(1, 1, 1)), (2, None), (3, date(2020, 1, 1))])
    assert collect_sorted_rows(
        df.filter(build_date_filter(df.filter("n < 3"), "day")).select("n")
    ) == [(1,), (2,)]
    assert df.filter(build_date_filter(df.limit(0), "day")).isEmpty()
    assert df.filter(build_date_filter(df, "day", max_days=2)).count() == 3


def test_top_rows_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_rows(make_skewed_df(spark), ["key"], ["id"], 5, "place")
    )
    assert "5, Partial" in plan.split("Exchange")[1]


def test_catalogue_join_pushes_down_page_filter_and_prunes_columns(spark, small_folder):
    dataset = Dataset(spark, small_folder)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(build_songplay_rows(dataset.events, dataset.catalogue))
    assert "EqualTo(page,NextSong)" in plan
    assert "first_name" not in plan and "artist_latitude" not in plan
