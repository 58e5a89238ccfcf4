"""Exact co-occurrence counts for items in baskets, such as songs played in the same session.

Expanding a basket into pairs is quadratic, so it is avoided wherever the result allows. Items below
the minimum support are filtered out first. Small baskets are expanded and counted, but *large* ones only
generate candidate itemsets, whose large-basket support is then looked up. An itemset in k large baskets is
generated by the smallest of them, so each item can be pruned from its k - 1 largest. Large baskets with
little overlap therefore generate almost no candidates, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from spinmart.functions.nulls import all_not_null
from spinmart.operators.basics import (
    symmetrize_pairs,
    repartition_by_keys,
    union_by_name,
)
from spinmart.operators.joins import skew_join
from spinmart.operators.ranking import top_rows
from spinmart.scratch import materialize, write_scratch

BLOCK_SIZE = 500

_ITEM_COLUMNS = ["n_baskets", "item", "kind"]


def _add_suffix(columns: Sequence[str], suffix: str) -> list[str]:
    return [name + suffix for name in columns]


def _rename_with_suffix(
    df: DataFrame, columns: Sequence[str], suffix: str
) -> DataFrame:
    return df.withColumnsRenamed(dict(zip(columns, _add_suffix(columns, suffix))))


def tiled_pairs(
    members: DataFrame,
    group: Sequence[str],
    member: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all member pairs in each group, as columns suffixed ``_a`` and ``_b`` with the smaller member first.

    Large groups are hashed into blocks, and each pair of blocks (a tile) gets its own join key to spread the work.
    """
    block_counts = members.groupBy(*group).agg(
        ceil(count("*") / block_size).alias("_blocks")
    )
    with_blocks = skew_join(
        members, materialize(block_counts.filter(col("_blocks") > 1)), group, "left"
    ).fillna({"_blocks": 1})
    tile_keys = [*group, "_row", "_column"]
    block_id = pmod(xxhash64(*member), col("_blocks"))
    member_struct = struct(*member)
    left = with_blocks.select(
        *group, block_id, explode(sequence(block_id, col("_blocks") - 1)), member_struct
    ).toDF(*tile_keys, "_one")
    right = with_blocks.select(
        *group, explode(sequence(lit(0), block_id)), block_id, member_struct
    ).toDF(*tile_keys, "_other")
    pairs = (
        repartition_by_keys(left, *tile_keys)
        .join(repartition_by_keys(right, *tile_keys).hint("merge"), tile_keys)
        .filter("_row < _column OR _one < _other")
    )
    ordered_pair = {"_a": least("_one", "_other"), "_b": greatest("_one", "_other")}
    pair_columns = [
        col(suffix)[name].alias(name + suffix)
        for suffix in ordered_pair
        for name in member
    ]
    return pairs.withColumns(ordered_pair).select(*group, *pair_columns)


@dataclass(frozen=True)
class _BasketIndex:
    """The ``items`` in at least ``min_baskets`` baskets, and their memberships in ``small`` and ``large`` baskets.

    Items in exactly the same large baskets form an equivalence class, ``kind``, identified by its smallest item.
    """

    items: DataFrame
    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls, basket_items: DataFrame, min_baskets: int, block_size: int
    ) -> _BasketIndex:
        item_counts = (
            basket_items.groupBy("item")
            .agg(count("*").alias("n_baskets"))
            .filter(col("n_baskets") >= min_baskets)
        )
        items = materialize(
            item_counts.withColumn(
                "kind", lit(None).cast(basket_items.schema["item"].dataType)
            )
        )
        members = materialize(skew_join(basket_items, items, ["item"]))
        large_sizes = materialize(
            members.groupBy("basket")
            .agg(count("*").alias("size"))
            .filter(col("size") > block_size)
        )
        if large_sizes.isEmpty():
            return cls(items, members, None)

        with_size = skew_join(
            members.select("basket", "item"), large_sizes, ["basket"], "left"
        )
        digest = struct(
            *[bit_xor(xxhash64(lit(seed), "basket")) for seed in (1, 2)]
        ).alias("digest")
        digests = materialize(
            with_size.filter(all_not_null("size")).groupBy("item").agg(digest)
        )
        kinds = skew_join(
            digests,
            digests.groupBy("digest").agg(F.min("item").alias("kind")),
            ["digest"],
        )
        items = materialize(
            items.drop("kind").join(kinds.drop("digest"), "item", "left")
        )
        members = materialize(skew_join(with_size, items, ["item"], left_like=members))
        return cls(
            items,
            members.filter(~all_not_null("size")).drop("size"),
            members.filter(all_not_null("size")),
        )

    def proposing(self, min_baskets: int) -> DataFrame:
        """Return each item's large-basket memberships, excluding its ``min_baskets - 1`` largest baskets."""
        largest = top_rows(
            self.large, ["item"], [desc("size"), "basket"], min_baskets - 1, "place"
        )
        return materialize(
            self.large.join(largest, ["basket", "item"], "left_anti").drop("size")
        )

    def with_large_count(
        self, itemsets: DataFrame, suffixes: Sequence[str]
    ) -> DataFrame:
        """Add ``n_large``, the number of large baskets that contain the whole itemset, looked up by ``kind``."""
        if self.large is None:
            return itemsets.withColumn("n_large", lit(0))
        itemsets = materialize(itemsets)
        kind_columns = [f"kind{suffix}" for suffix in suffixes]
        basket_kinds = self.large.filter("item = kind").select("basket", "kind")
        distinct_kinds = materialize(itemsets.select(*kind_columns).dropna().distinct())
        matches = skew_join(
            distinct_kinds,
            basket_kinds.toDF("basket", kind_columns[0]),
            kind_columns[:1],
            right_skewed=True,
        )
        for kind_column in kind_columns[1:]:
            matches = skew_join(
                matches,
                basket_kinds.toDF("basket", kind_column),
                ["basket", kind_column],
                "left_semi",
            )
        counts = materialize(
            matches.groupBy(*kind_columns).agg(count("*").alias("n_large"))
        )
        return skew_join(itemsets, counts, kind_columns, "left").fillna({"n_large": 0})


def _find_large_basket_candidates(
    baskets: _BasketIndex, min_shared: int, limit: int, block_size: int
) -> DataFrame:
    """Return the pairs that could rank in the top ``limit`` even if they co-occur only in large baskets.

    Pairs are generated per ``kind`` rather than per item. Among items that share equally many large baskets with a
    kind, the rarest are the most similar to any item of that kind, so only the ``limit + 1`` rarest are candidates.
    """
    cross_kind_pairs = tiled_pairs(
        baskets.proposing(min_shared).filter("item = kind"),
        ["basket"],
        ["kind"],
        block_size,
    )
    same_kind_pairs = (
        baskets.items.filter("item = kind")
        .select("kind", "kind")
        .toDF("kind_a", "kind_b")
    )
    pair_counts = baskets.with_large_count(
        cross_kind_pairs.drop("basket").distinct().unionByName(same_kind_pairs),
        ["_a", "_b"],
    )
    frequent_pairs = materialize(
        symmetrize_pairs(
            pair_counts.filter(col("n_large") >= min_shared), ["kind_a"], ["kind_b"]
        ).distinct()
    )

    def select_rarest(df: DataFrame, *keys: str) -> DataFrame:
        return materialize(
            top_rows(df, keys, ["n_baskets_b", "item_b"], limit + 1, "place").drop(
                "place"
            )
        )

    large_basket_items = baskets.items.filter(all_not_null("kind"))
    representatives = select_rarest(
        _rename_with_suffix(large_basket_items, _ITEM_COLUMNS, "_b"), "kind_b"
    )
    candidates = select_rarest(
        skew_join(frequent_pairs, representatives, ["kind_b"]), "kind_a", "n_large"
    )
    pairs = skew_join(
        _rename_with_suffix(large_basket_items, _ITEM_COLUMNS, "_a"),
        candidates,
        ["kind_a"],
    )
    return pairs.filter(col("item_a") != col("item_b")).withColumn("count", lit(0))


def find_similar_items(
    basket_items: DataFrame, limit: int, min_shared: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each item's top ``limit`` matches by Jaccard index, among those sharing at least ``min_shared`` baskets.

    ``basket_items`` must be unique on ``basket`` and ``item``, and is scanned several times.
    """
    baskets = _BasketIndex.of(basket_items, min_shared, block_size)
    columns_a = _add_suffix(_ITEM_COLUMNS, "_a")
    columns_b = _add_suffix(_ITEM_COLUMNS, "_b")
    pair_counts = (
        tiled_pairs(baskets.small, ["basket"], _ITEM_COLUMNS, block_size)
        .groupBy(*columns_a, *columns_b)
        .count()
    )
    candidates = pair_counts.filter(
        (col("count") >= min_shared) | all_not_null("kind_a", "kind_b")
    )
    n_shared = col("count") + col("n_large")
    pairs = symmetrize_pairs(
        baskets.with_large_count(candidates, ["_a", "_b"]).filter(
            n_shared >= min_shared
        ),
        columns_a,
        columns_b,
    )
    if baskets.large is not None:
        all_pairs = union_by_name(
            [
                pairs,
                _find_large_basket_candidates(baskets, min_shared, limit, block_size),
            ]
        )
        pairs = all_pairs.groupBy(*columns_a, *columns_b, "n_large").agg(
            F.max("count").alias("count")
        )
    scored = pairs.select(
        col("item_a").alias("item"),
        col("item_b").alias("other"),
        n_shared.alias("n_shared"),
        (n_shared / (col("n_baskets_a") + col("n_baskets_b") - n_shared)).alias(
            "jaccard"
        ),
    )
    return top_rows(scored, ["item"], [desc("jaccard"), "other"], limit, "rank")


def _filter_by_support(
    baskets: _BasketIndex,
    occurrences: DataFrame,
    suffixes: Sequence[str],
    min_baskets: int,
) -> DataFrame:
    """Return the itemsets whose support across small and large baskets is at least ``min_baskets``."""
    columns = [
        name for suffix in suffixes for name in _add_suffix(_ITEM_COLUMNS, suffix)
    ]
    small_counts = occurrences.groupBy(*columns).agg(
        count_if("is_small").alias("count")
    )
    candidates = small_counts.filter(
        (col("count") >= min_baskets)
        | all_not_null(*[f"kind{suffix}" for suffix in suffixes])
    )
    support = (col("count") + col("n_large")).alias("support")
    return (
        baskets.with_large_count(candidates, suffixes)
        .select(*columns, support)
        .filter(col("support") >= min_baskets)
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs and triples in at least ``min_baskets`` baskets, as sorted ``items`` with ``support`` and ``lift``.

    A triple is a candidate only if its rarest item forms a frequent pair with each of the other two.
    """
    baskets = _BasketIndex.of(basket_items, min_baskets, block_size)
    members = baskets.small.withColumn("is_small", lit(True))
    basket_keys = ["basket", "is_small"]
    if baskets.large is not None:
        members = union_by_name(
            [members, baskets.proposing(min_baskets).withColumn("is_small", lit(False))]
        )
    pair_occurrences = write_scratch(
        tiled_pairs(members, basket_keys, _ITEM_COLUMNS, block_size)
    )
    pairs = materialize(
        _filter_by_support(baskets, pair_occurrences, ["_a", "_b"], min_baskets)
    )

    frequent_occurrences = skew_join(
        pair_occurrences,
        pairs.select("item_a", "item_b"),
        ["item_a", "item_b"],
        "left_semi",
    )
    rarest = struct(
        *[col(f"{name}_a").alias(f"{name}_rarest") for name in _ITEM_COLUMNS]
    ).alias("rarest")
    extensions = frequent_occurrences.select(
        *basket_keys, rarest, *[col(f"{name}_b").alias(name) for name in _ITEM_COLUMNS]
    )
    triple_occurrences = tiled_pairs(
        materialize(extensions), [*basket_keys, "rarest"], _ITEM_COLUMNS, block_size
    ).select("*", "rarest.*")
    triples = _filter_by_support(
        baskets, triple_occurrences, ["_rarest", "_a", "_b"], min_baskets
    )

    total_baskets = lit(basket_items.select("basket").distinct().count())

    def summarize_itemsets(itemsets: DataFrame, *suffixes: str) -> DataFrame:
        lift = col("support") / total_baskets
        for suffix in suffixes:
            lift /= col(f"n_baskets{suffix}") / total_baskets
        items = sort_array(array(*[f"item{suffix}" for suffix in suffixes]))
        return itemsets.select(items.alias("items"), "support", lift.alias("lift"))

    return union_by_name(
        [
            summarize_itemsets(pairs, "_a", "_b"),
            summarize_itemsets(triples, "_rarest", "_a", "_b"),
        ]
    )
