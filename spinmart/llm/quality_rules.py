"""Quality rules with thresholds that adapt to each document's language and source.

German words are long and programming forums are full of symbols, so a fixed threshold is too strict for some
groups and too lax for others. Instead, each signal gets a quantile sketch per language and source, and a document
fails if it lies far outside its group's quartiles. Sketches can be persisted and merged with those of later crawls.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from spinmart.llm import arrays, sketches
from spinmart.llm.documents import (
    left_join_as_struct,
    temp_column_name,
    checkpoint_to_storage,
    with_text_columns,
)
from spinmart.llm.texts import Texts, Words

# Base rule thresholds, applied to every group.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

_GROUP_COLUMNS = ["lang", "source"]
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]


class Signal(NamedTuple):
    """A quality signal, defined as the ratio of two metrics."""

    numerator: str
    denominator: str
    least_spread: float
    """Lower bound on the interquartile range, e.g. for signals that are mostly 0."""
    low_is_bad: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.75, low_is_bad=True),
    "symbols": Signal("n_symbols", "word_chars", 0.01),
    "capitals": Signal("n_capitals", "word_chars", 0.05),
    "repeated_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.08),
}


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.windows(REPEAT_WINDOW)
    ngram_ids = arrays.window_ids(words.ids(), REPEAT_WINDOW)[starts]
    starts = starts[
        arrays.duplicate_mask(
            arrays.pair_ids(arrays.segment_ids(words.offsets)[starts], ngram_ids)
        )
    ]
    return arrays.segment_sums(
        arrays.covered(starts, starts + REPEAT_WINDOW, len(words)), words.offsets
    )


def _compute_metrics(texts: Texts) -> list[np.ndarray]:
    words, lines = Words(texts), Words(texts, b"\n")
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_first_occurrence = arrays.first_seen(
        arrays.pair_ids(arrays.segment_ids(lines.offsets), lines.ids())
    )
    return [
        words.counts(),
        texts.count(words.in_word & texts.starts_character()),
        texts.count(texts.is_any_of(SYMBOLS)),
        arrays.segment_sums(has_word & ~is_first_occurrence, lines.offsets),
        _count_repeated_words(words),
        arrays.segment_sums(has_word, lines.offsets),
        texts.count(texts.is_any_of(CAPITALS)),
    ]


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` for each text. All metrics are 0 for a null or empty text.

    In order, they count words, code points in words, ``SYMBOLS``, lines that duplicate an earlier line, words in
    an 8-gram that repeats within the text, lines, and ``CAPITALS``. Lines without a word are ignored.
    """
    return with_text_columns(
        docs, _compute_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _value(signal: Signal) -> Column:
    return try_divide(signal.numerator, signal.denominator)


def _group_key() -> Column:
    """Build a null-safe join key from the language and source."""
    return to_json(struct(*_GROUP_COLUMNS))


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from documents that pass the base rules."""
    values = create_map(
        *[
            part
            for name, signal in SIGNALS.items()
            for part in (lit(name), _value(signal))
        ]
    )
    signals = metrics.filter(~_fails_base_rules()).select(
        *_GROUP_COLUMNS, explode(values).alias("signal", "value")
    )
    return sketches.sketch(signals, [*_GROUP_COLUMNS, "signal"], "value")


def compute_thresholds(
    signal_sketches: DataFrame, spreads: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute each sketch's ``low`` and ``high`` thresholds, ``spreads`` interquartile ranges beyond its quartiles.

    A group with fewer than ``min_documents`` falls back to the merged sketch of its language, then of the corpus.
    """
    signal_sketches = checkpoint_to_storage(signal_sketches)
    groups = signal_sketches.select(*_GROUP_COLUMNS, "signal").distinct()
    levels = {"own": _GROUP_COLUMNS, "language": ["lang"], "corpus": []}
    for level, columns in levels.items():
        keys = [*columns, "signal"]
        quartiles = sketches.quantiles(
            sketches.merge(signal_sketches, keys), keys, {"lower": 0.25, "upper": 0.75}
        )
        eligible = quartiles.filter(col("count") >= (min_documents if columns else 0))
        join_key = to_json(struct(*keys))
        eligible = eligible.select(
            join_key.alias("key"), struct("lower", "upper").alias(level)
        )
        groups = groups.withColumn("key", join_key).join(eligible, "key", "left")

    quartiles = coalesce(*levels)
    min_iqr = create_map(
        *[
            lit(part)
            for name, signal in SIGNALS.items()
            for part in (name, signal.least_spread)
        ]
    )
    margin = spreads * greatest(
        quartiles["upper"] - quartiles["lower"], min_iqr[col("signal")]
    )
    low = quartiles["lower"] - margin
    high = quartiles["upper"] + margin
    return groups.select(
        *_GROUP_COLUMNS, "signal", low.alias("low"), high.alias("high")
    )


def judge(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join each document's metrics to its group's ``thresholds``, and add ``base_failed``, ``outliers`` and ``kept``.

    ``outliers`` lists the signals that are out of bounds. Only the base rules apply to groups without thresholds.
    """
    bounds_by_signal = map_from_entries(
        collect_list(struct("signal", struct("low", "high")))
    )
    group_thresholds = checkpoint_to_storage(
        thresholds.groupBy(_group_key().alias("group")).agg(
            bounds_by_signal.alias("cutoffs")
        )
    )
    temp_column = temp_column_name()

    def flag_outlier(name: str, signal: Signal) -> Column:
        bounds = col(temp_column)["cutoffs"][name]
        value = _value(signal)
        return when(
            (value > bounds["high"])
            | (lit(signal.low_is_bad) & (value < bounds["low"])),
            name,
        )

    outliers = array_compact(
        array(*[flag_outlier(*entry) for entry in SIGNALS.items()])
    )
    passes_rules = ~_fails_base_rules() & (size(outliers) == 0)
    joined = left_join_as_struct(
        metrics, group_thresholds, temp_column, on={"group": _group_key()}
    )
    return joined.withColumns(
        {"base_failed": _fails_base_rules(), "kept": passes_rules, "outliers": outliers}
    ).drop(temp_column)


def apply_quality_rules(
    docs: DataFrame, spreads: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute quality metrics and check them against thresholds derived from ``docs`` per ``lang`` and ``source``.

    The text is read twice, which is cheaper than persisting or shuffling it. Null and empty texts fail the base
    rules. A null language or source is treated as a regular value, and duplicate rows each count in the sketches.
    See the package docstring for other edge cases.
    """
    metrics = with_quality_metrics(docs)
    return judge(
        metrics,
        compute_thresholds(build_signal_sketches(metrics), spreads, min_documents),
    )
