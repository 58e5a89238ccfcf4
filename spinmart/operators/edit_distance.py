"""Fuzzy text matching within a maximum edit distance, without an all-pairs comparison.

If an entry is split into ``k + 1`` segments, ``k`` edits leave at least one unchanged, so only
strings that share a segment are compared (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Entries
that share a very frequent segment, such as "(Live)", are instead matched on their variants with
up to ``k`` deletions (Bocek, Hunt and Stiller, "FastSS", 2007). Both methods are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    xxhash64,
)

from spinmart.operators.basics import repartition_by_keys, union_by_name
from spinmart.operators.joins import skew_join
from spinmart.operators.ordering import sort_with_consecutive_ids
from spinmart.operators.ranking import first_row_per_group
from spinmart.scratch import materialize, write_scratch

_TIE_BREAK_COLUMNS = ["entry_id", "entry"]


def _segment_hash(
    key: str, text_column: str, entry_length: Column, shift: Column, max_edits: int
) -> Column:
    """Hash the substring at the position of segment ``_segment_no`` in an entry of ``entry_length``, offset by ``shift``."""
    segment_no = col("_segment_no")
    start, end = (
        floor(entry_length * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment_no, segment_no + 1)
    )
    return xxhash64(
        key,
        entry_length,
        segment_no,
        col(text_column).substr(start + shift + 1, end - start),
    ).alias("_segment")


def _explode_entry_segments(entries: DataFrame, key: str, max_edits: int) -> DataFrame:
    exploded = entries.withColumn(
        "_segment_no", explode(sequence(lit(0), lit(max_edits)))
    )
    return exploded.select(
        *entries.columns,
        _segment_hash(key, "entry", length("entry"), lit(0), max_edits),
    )


def _explode_probe_segments(probes: DataFrame, key: str, max_edits: int) -> DataFrame:
    """Emit every segment a matching entry could share. Some unchanged segment i (from 0) has at most i edits before it."""
    alignments = [
        struct(
            lit(length_diff).alias("_growth"),
            lit(segment_no).alias("_segment_no"),
            lit(shift).alias("_shift"),
        )
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_no in range(max_edits + 1)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_edits - segment_no
    ]
    entry_length = length("probe") - col("_growth")
    exploded = probes.select("*", inline(array(*alignments))).filter(entry_length >= 0)
    return exploded.select(
        key,
        "probe",
        _segment_hash(key, "probe", entry_length, col("_shift"), max_edits),
    )


def _generate_deletion_variants(
    df: DataFrame, key: str, text_column: str, max_edits: int
) -> DataFrame:
    """Generate all variants with up to ``max_edits`` deletions, hashing the remaining text and the deleted positions."""
    levels = [
        repartition_by_keys(df, key, text_column).withColumns(
            {"_left": col(text_column), "_cut": lit(0), "_cuts": lit(0)}
        )
    ]
    for _ in range(max_edits):
        next_positions = explode(sequence("_cut", length("_left") - 1))
        deletions = (
            levels[-1]
            .filter(col("_cut") < length("_left"))
            .withColumn("_cut", next_positions)
        )
        remaining_text = overlay("_left", lit(""), col("_cut") + 1, 1)
        levels.append(
            deletions.withColumns(
                {"_left": remaining_text, "_cuts": xxhash64("_cuts", "_cut")}
            )
        )
    return union_by_name(levels).withColumns(
        {"_variant": xxhash64(key, "_left"), "_cuts": xxhash64("_cuts", key, "_left")}
    )


def _find_deletion_candidates(
    probes: DataFrame, entries: DataFrame, key: str, max_edits: int
) -> DataFrame:
    """Return candidate pairs of probes and entries that share a deletion variant.

    Entries that differ only at the deleted positions are equidistant through that variant, so they are deduplicated
    in tie-break order. A probe's candidate count therefore does not grow with the number of similar entries.
    """
    ranked = materialize(
        sort_with_consecutive_ids(entries, _TIE_BREAK_COLUMNS, "_rank")
    )
    entry_variants = (
        _generate_deletion_variants(ranked, key, "entry", max_edits)
        .groupBy("_variant", "_cuts")
        .agg(F.min("_rank").alias("_rank"))
    )
    probe_variants = _generate_deletion_variants(
        probes, key, "probe", max_edits
    ).select(key, "probe", "_variant")
    # Both sides are hundreds of times larger than Spark would estimate; write them out to avoid a mistaken broadcast.
    matches = skew_join(
        write_scratch(probe_variants),
        write_scratch(entry_variants.drop("_cuts")),
        ["_variant"],
    )
    return skew_join(
        write_scratch(matches.drop("_variant").distinct()), ranked, [key, "_rank"]
    )


def find_nearest_text(
    probes: DataFrame,
    entries: DataFrame,
    key: str,
    max_edits: int,
    hot_segment_threshold: int = 200,
) -> DataFrame:
    """Return the closest ``entry`` with the same ``key`` for each ``probe``, if one is within ``max_edits``.

    Both inputs must be unique on key and text. ``n_edits`` is the Levenshtein distance: the number of code points
    inserted, deleted or replaced. Ties are broken by the smallest ``entry_id``, then the smallest entry.
    """
    entry_segments = _explode_entry_segments(
        entries.select(key, *_TIE_BREAK_COLUMNS), key, max_edits
    )
    probe_segments = _explode_probe_segments(probes, key, max_edits)
    hot_segments = materialize(
        entry_segments.groupBy("_segment")
        .count()
        .filter(col("count") > hot_segment_threshold)
        .select("_segment")
    )

    def filter_to_hot_segments(df: DataFrame) -> DataFrame:
        return materialize(
            skew_join(df, hot_segments, ["_segment"], "left_semi")
            .drop("_segment")
            .distinct()
        )

    infrequent_segments = skew_join(
        entry_segments, hot_segments, ["_segment"], "left_anti"
    )
    candidates = [
        skew_join(
            probe_segments, infrequent_segments, [key, "_segment"], left_exploded=True
        )
    ]
    if not hot_segments.isEmpty():
        candidates.append(
            _find_deletion_candidates(
                filter_to_hot_segments(probe_segments),
                filter_to_hot_segments(entry_segments),
                key,
                max_edits,
            )
        )
    distances = union_by_name(candidates).select(
        key,
        "probe",
        *_TIE_BREAK_COLUMNS,
        levenshtein("probe", "entry", max_edits).alias("n_edits"),
    )
    return first_row_per_group(
        distances.filter(col("n_edits") >= 0),
        [key, "probe"],
        ["n_edits", *_TIE_BREAK_COLUMNS],
    )
