"""An incremental suffix array index, built in batches with the logarithmic method (Bentley and Saxe 1980).

A *level* is the suffix array of 1, 2, 4, ... batches. It is sparse: it holds only the suffixes that start at
an anchor (see ``passages``), about one in 38, which is enough to find every match of the minimum length
(Grabowski and Raniszewski 2015). Each level is stored as Parquet, bucketed and sorted by ``head``, the
suffix's leading bytes. All levels use the same bucketing, so scans and merges need no shuffle.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, inline, lag, lit, struct

from spinmart.llm.documents import DOCUMENT_KEY, compressed_write_settings
from spinmart.llm.passages import (
    WindowConfig,
    select_with_match_key,
    split_into_passages,
)
from spinmart.llm.texts import Bytes
from spinmart.operators.joins import skew_join
from spinmart.scratch import new_scratch_path
from spinmart.session import get_shuffle_partitions, temporary_settings
from spinmart.sources.filesystem import StoragePath

# Among a batch's suffixes with the same head, ``follows`` is true for all but the first.
_SUFFIX_SCHEMA = "head binary, id long, variant long, first int, n_windows int, matched boolean, follows boolean"
_PASSAGE_COLUMNS = ["head", *DOCUMENT_KEY, "first", "n_windows", "matched"]

# Read each bucket in one task, reuse its sort order, and preserve the bucket partitioning through unions.
_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.unionOutputPartitioning": "true",
}

# Heads are nearly unique, so skip dictionary encoding. Also skip compression for per-batch temporary files.
_LEVEL_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}
_UNSORTED_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "none"}


class Level(NamedTuple):
    name: str
    n_batches: int


def _flag_duplicate_runs(suffixes: DataFrame) -> DataFrame:
    """Sort suffixes by head. Set ``matched`` on those that share a head, and ``follows`` on all but the first."""
    by_head = Window.partitionBy("head").orderBy("head")
    has_previous, has_next = (
        lag(lit(True), offset, False).over(by_head) for offset in (1, -1)
    )
    return suffixes.withColumns(
        {"matched": col("matched") | has_previous | has_next, "follows": has_previous}
    )


def merge_scan(left_suffixes: DataFrame, right_suffixes: DataFrame) -> DataFrame:
    """Merge-join two sorted arrays on ``head`` in one pass, returning both sides' suffixes not already ``matched``.

    Only one suffix per batch and head is joined, so a hot key produces no more pairs than any other.
    """
    left, right = (
        level.filter("follows IS NOT TRUE") for level in (left_suffixes, right_suffixes)
    )
    pairs = left.alias("one").join(right.alias("other").hint("merge"), "head")
    both_sides = array(
        *[
            struct(*[f"{side}.{name}" for name in _PASSAGE_COLUMNS])
            for side in ("one", "other")
        ]
    )
    return pairs.select(inline(both_sides)).filter("NOT matched")


class SuffixIndex:
    """A suffix index stored in ``folder``, or in a scratch folder by default. Supports one writer at a time.

    An existing index keeps the ``min_bytes`` and ``n_shards`` it was created with. A batch is committed
    only once its state file is in place, so an interrupted batch can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        min_bytes: int = 100,
        n_shards: int | None = None,
    ):
        self._spark = spark
        self._folder = StoragePath(spark, folder or new_scratch_path(spark, "suffixes"))
        self._folder.make_folder()
        if folder is None:
            self._folder.remove_at_exit()
        state = {
            "min_bytes": min_bytes,
            "n_shards": n_shards or get_shuffle_partitions(spark),
            "levels": [],
            "matches": [],
        }
        if state_files := [
            name for name in self._folder.names() if name.startswith("state-")
        ]:
            state = json.loads((self._folder / state_files[-1]).read_text())
        self.windows = WindowConfig(Bytes, state["min_bytes"])
        self.levels = [Level(*level) for level in state["levels"]]
        self._n_shards: int = state["n_shards"]
        self._matches: list[str] = state["matches"]
        self._made_here: set[str] = set()

    def add(self, batch: DataFrame) -> None:
        """Build a suffix array for a batch of documents, and record matches within it and against every level.

        Equal-sized levels are merged first, which avoids an unnecessary merge after the last batch.
        """
        with compressed_write_settings(self._spark), temporary_settings(
            self._spark, _BUCKETED_SCAN_CONF
        ):
            levels = self._merged_levels()
            batch_passages = split_into_passages(batch, self.windows).select(
                *_PASSAGE_COLUMNS, "leads"
            )
            staging_name = self._write(batch_passages, "passages", **_UNSORTED_OPTIONS)
            passages = self._read(staging_name)
            representatives = (
                passages.filter("leads")
                .select(_PASSAGE_COLUMNS)
                .repartition(self._n_shards, "head")
            )
            new_level = self._write_level(_flag_duplicate_runs(representatives), 1)

            suffixes = self.read_level(new_level)
            match_dfs = [passages.filter("NOT leads"), suffixes.filter("matched")]
            match_dfs += [
                merge_scan(existing, suffixes)
                for existing in map(self.read_level, levels)
            ]
            byte_range_columns = {
                "start": col("first"),
                "size": col("n_windows") + self.windows.width - 1,
            }
            keyed_dfs = [
                select_with_match_key(df.withColumns(byte_range_columns))
                for df in match_dfs
            ]
            matches_name = self._write(
                reduce(DataFrame.unionByName, keyed_dfs), "matches", **_LEVEL_OPTIONS
            )

        superseded = [level.name for level in self.levels if level not in levels]
        self._commit([*levels, new_level], [*self._matches, matches_name])
        self._discard([staging_name, *superseded])

    def matches(self) -> DataFrame:
        """Return the passages, across all batches, that share the prefix at their anchor with another passage."""
        return self._read(*self._matches)

    def latest_matches(self) -> DataFrame:
        """Return the latest batch's matches, together with the earlier passages they match."""
        latest = self._read(self._matches[-1])
        related = skew_join(
            self.matches(), latest.select("key").distinct(), ["key"], "left_semi"
        )
        return related.unionByName(latest.filter(col("key").isNull()))

    def close(self) -> None:
        """Delete the levels created by this instance, keeping the matches. Call after adding the last batch."""
        self._discard([level.name for level in self.levels])

    def read_level(self, level: Level) -> DataFrame:
        """Read a level's suffixes, using a short-lived catalog table to give Spark the bucketing metadata."""
        table = f"suffixes_{uuid.uuid4().hex}"
        location = (
            (self._folder / level.name).uri().replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table} ({_SUFFIX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (head) SORTED BY (head) INTO {self._n_shards} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _merged_levels(self) -> list[Level]:
        """Compact equal-sized levels in a single merge, like carries in a binary counter, and return all levels."""
        remaining = self.levels[:-1]
        to_merge = self.levels[-1:]
        while remaining and remaining[-1].n_batches == sum(
            level.n_batches for level in to_merge
        ):
            to_merge.append(remaining.pop())
        if len(to_merge) < 2:
            return self.levels
        suffixes = reduce(DataFrame.unionByName, map(self.read_level, to_merge))
        return [
            *remaining,
            self._write_level(suffixes, sum(level.n_batches for level in to_merge)),
        ]

    def _new_name(self, kind: str) -> str:
        name = f"{kind}_{uuid.uuid4().hex}"
        self._made_here.add(name)
        return name

    def _write(self, df: DataFrame, kind: str, **options: str) -> str:
        name = self._new_name(kind)
        df.write.options(**options).parquet(str(self._folder / name))
        return name

    def _read(self, *names: str) -> DataFrame:
        return self._spark.read.parquet(*[str(self._folder / name) for name in names])

    def _write_level(self, suffixes: DataFrame, n_batches: int) -> Level:
        name = self._new_name("level")
        writer = suffixes.write.format("parquet").options(**_LEVEL_OPTIONS)
        writer.bucketBy(self._n_shards, "head").sortBy("head").saveAsTable(
            name, path=(self._folder / name).uri()
        )
        self._spark.sql(f"DROP TABLE {name}")
        return Level(name, n_batches)

    def _commit(self, levels: list[Level], matches: list[str]) -> None:
        state = {
            "min_bytes": self.windows.width,
            "n_shards": self._n_shards,
            "levels": levels,
            "matches": matches,
        }
        temp_file = self._folder / self._new_name("draft")
        temp_file.write_text(json.dumps(state))
        temp_file.move_to(self._folder / f"state-{len(matches):08d}.json")
        self.levels, self._matches = levels, matches

    def _discard(self, names: list[str]) -> None:
        """Delete the named folders that this instance created. Folders from earlier runs are left to their owner."""
        for name in self._made_here.intersection(names):
            (self._folder / name).remove()
