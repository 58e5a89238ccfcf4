"""Near-duplicate document clustering using min-max hashing, with every edge verified by exact Jaccard similarity.

1. Exact duplicates collapse into one *node*. Each node's signature is split into LSH bands, and equal bands form a bucket.
2. Each bucket member is compared with a single *pivot* instead of with every other member. If all members
   match the pivot, the bucket is connected and needs no further comparisons.
3. Members of the remaining buckets are resolved exactly. Two similar sets must share one of their rarest few
   shingles (prefix filtering; Xiao et al. 2008), so documents that only share a common passage are never paired.
   Candidates are again compared with a pivot, and finally with any candidates still in another component.

Bucket sizes are not capped, and neither a near-duplicate cluster nor a frequent passage is expanded into all its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    every,
    explode,
    first,
    floor,
    greatest,
    least,
    length,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from spinmart.llm import arrays
from spinmart.llm.documents import (
    DOCUMENT_KEY,
    left_join_as_struct,
    select_with_document_key,
    map_texts,
    temp_column_name,
    checkpoint_to_storage,
    flatten_struct,
    with_text_columns,
)
from spinmart.llm.shingles import Shingles, band_keys
from spinmart.llm.sparse_joins import sparse_join
from spinmart.llm.texts import Texts
from spinmart.operators.components import connected_components
from spinmart.operators.joins import skew_join

_EDGE_COLUMNS = ["src", "dst"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Two texts exactly at the threshold share no band with probability ``(1 - threshold ** band_rows) ** n_bands``,
    which by default is 5 in 100 million.
    """

    width: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_rows: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.n_bands % 2:
            raise ValueError(
                "The threshold must be in (0, 1], and half of the bands are of minima, half of maxima"
            )

    def sign(self, texts: Texts) -> list:
        shingles = Shingles(texts, self.width)
        keys = band_keys(
            shingles.min_max_signatures(self.n_bands * self.band_rows // 2),
            self.n_bands,
        )
        return [
            shingles.sizes,
            arrays.list_array(np.arange(len(texts) + 1) * self.n_bands, keys.ravel()),
        ]

    def confirm_links(self, pairs: pa.RecordBatch) -> list:
        """Check each pair against the Jaccard threshold. Its two texts are concatenated in ``text``."""
        pair_texts = Texts.of(pairs["text"])
        starts = pair_texts.offsets[:-1]
        splits = pair_texts.offsets[:-1] + pairs["middle"].to_numpy()
        ends = pair_texts.offsets[1:]
        shingles = Shingles(
            pair_texts.slices(np.append(starts, splits), np.append(splits, ends)),
            self.width,
        )
        intersection = shingles.overlaps()
        threshold = Fraction(self.threshold).limit_denominator()
        union = shingles.sizes.reshape(2, -1).sum(axis=0) - intersection
        return [
            pairs["src"],
            pairs["dst"],
            intersection * threshold.denominator >= union * threshold.numerator,
        ]

    def list_shingles(self, nodes: pa.RecordBatch) -> list:
        shingles = Shingles(Texts.of(nodes["text"]), self.width)
        node_indices = arrays.segment_ids(shingles.offsets)
        return [
            nodes["node"].take(node_indices),
            shingles.sizes[node_indices],
            shingles.hashes().view(np.int64),
        ]


def _canonical_edge(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("src"),
        greatest(left_col, right_col).alias("dst"),
    ]


def _compare(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Flag each of the distinct ``pairs`` as ``linked`` if it meets the similarity threshold."""
    for endpoint in _EDGE_COLUMNS:
        pairs = skew_join(
            pairs,
            texts.select(
                col("node").alias(endpoint), col("text").alias(f"{endpoint}_text")
            ),
            [endpoint],
        )
    pair_texts = pairs.select(
        *_EDGE_COLUMNS,
        concat("src_text", "dst_text").alias("text"),
        length("src_text").alias("middle"),
    )
    return checkpoint_to_storage(
        map_texts(
            pair_texts, similarity.confirm_links, "src long, dst long, linked boolean"
        )
    )


def _build_bucket_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair the earliest member of each ``bucket`` with every other member."""
    members = nodes.select("node", "id", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        min_by("node", "id").alias("pivot"), count("*").alias("size")
    )
    pivots = checkpoint_to_storage(buckets.filter("size > 1").drop("size"))
    members_with_pivot = sparse_join(members.drop("id"), pivots, ["bucket"])
    return checkpoint_to_storage(
        members_with_pivot.filter("node != pivot").select(
            "bucket", *_canonical_edge("node", "pivot")
        )
    )


def _distinct_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array(*_EDGE_COLUMNS)).alias("node")).distinct()


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select each node's shingles that could be the rarest one it shares with a similar node.

    All rarer shingles would then be unshared, so the node could only match sets of up to ``reach`` shingles.
    """
    shingles = checkpoint_to_storage(
        map_texts(texts, similarity.list_shingles, "node long, size int, shingle long")
    )
    frequencies = checkpoint_to_storage(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    shared_shingles = skew_join(shingles, frequencies, ["shingle"])
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    max_match_size = floor(max_overlap * (1 + 1 / similarity.threshold) + 1e-6) - col(
        "size"
    )
    prefix = shared_shingles.withColumn("reach", max_match_size).filter(
        col("reach") + 1e-6 >= similarity.threshold * col("size")
    )
    return checkpoint_to_storage(prefix.drop("count"))


def _with_best_pivots(prefix: DataFrame) -> DataFrame:
    """Add each shingle's ``pivot``, the node maximizing ``reach - size``, and drop rows that fail the size filter."""
    shingle_stats = prefix.groupBy("shingle").agg(
        F.max(struct(col("reach") - col("size"), "node"))["node"].alias("pivot"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        count("*").alias("n_holders"),
    )
    postings = skew_join(
        prefix,
        checkpoint_to_storage(shingle_stats.filter("n_holders > 1")),
        ["shingle"],
    )
    return checkpoint_to_storage(
        postings.filter("reach >= least_size AND size <= most_reach").select(
            *prefix.columns, "pivot"
        )
    )


def _with_component(
    df: DataFrame, node_col: str, components: DataFrame, name: str
) -> DataFrame:
    """Add the component of ``node_col`` as column ``name``. An isolated node is its own component."""
    temp_col = temp_column_name()
    joined = skew_join(
        df,
        components.select(
            col("node").alias(node_col), col("component").alias(temp_col)
        ),
        [node_col],
        "left",
    )
    return joined.withColumn(name, coalesce(temp_col, node_col)).drop(temp_col)


def _find_cross_component_pairs(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Pair size-compatible nodes that share a shingle across components. At least one is outside the pivot's component."""
    postings = checkpoint_to_storage(
        _with_component(
            _with_component(postings, "node", components, "group"),
            "pivot",
            components,
            "home",
        )
    )
    other_columns = [
        col(name).alias(f"other_{name}") for name in ("node", "size", "reach", "group")
    ]
    outside_pivot_component = postings.filter("group != home").select(
        "shingle", *other_columns
    )
    joined = skew_join(
        postings, outside_pivot_component, ["shingle"], right_skewed=True
    )
    candidates = joined.filter(
        "group != other_group AND size <= other_reach AND other_size <= reach"
    )
    return candidates.select(*_canonical_edge("node", "other_node"))


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` with at least one verified edge."""
    star_edges = _build_bucket_star_edges(nodes)
    pairs = checkpoint_to_storage(star_edges.select(*_EDGE_COLUMNS).distinct())
    candidates = checkpoint_to_storage(
        nodes.select("node", *DOCUMENT_KEY).join(_distinct_nodes(pairs), "node")
    )
    texts = sparse_join(
        select_with_document_key(docs, col("text").cast("binary")),
        candidates,
        DOCUMENT_KEY,
    )
    texts = checkpoint_to_storage(
        texts.dropDuplicates(DOCUMENT_KEY).select("node", "text")
    )
    compared = _compare(pairs, texts, similarity)

    def compare_new_pairs(candidate_pairs: DataFrame) -> DataFrame:
        return _compare(
            checkpoint_to_storage(
                candidate_pairs.distinct().join(compared, _EDGE_COLUMNS, "left_anti")
            ),
            texts,
            similarity,
        )

    def get_verified_edges() -> DataFrame:
        return compared.filter("linked").select(*_EDGE_COLUMNS)

    bucket_stats = (
        star_edges.join(compared, _EDGE_COLUMNS)
        .groupBy("bucket")
        .agg(every("linked").alias("all"), count("*").alias("n"))
    )
    unresolved_nodes = checkpoint_to_storage(
        _distinct_nodes(
            skew_join(
                star_edges,
                checkpoint_to_storage(bucket_stats.filter("n > 1 AND NOT all")),
                ["bucket"],
                "left_semi",
            )
        )
    )
    if unresolved_nodes.isEmpty():
        return connected_components(get_verified_edges())

    postings = _with_best_pivots(
        _select_prefix_shingles(texts.join(unresolved_nodes, "node"), similarity)
    )
    compared = compared.union(
        compare_new_pairs(
            postings.filter("node != pivot").select(*_canonical_edge("node", "pivot"))
        )
    )
    components = connected_components(get_verified_edges())
    cross_component_edges = compare_new_pairs(
        _find_cross_component_pairs(postings, components)
    ).filter("linked")
    if cross_component_edges.isEmpty():
        return components
    compared = compared.union(cross_component_edges)
    return connected_components(get_verified_edges())


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``n_rows`` and the ``kept`` flag for each distinct document."""
    digest = unhex(sha2(col("text").cast("binary"), 256)).alias("digest")
    texts = select_with_document_key(docs, "doc_id", digest, "text")
    signatures = checkpoint_to_storage(
        with_text_columns(
            texts, similarity.sign, "n_shingles long, bands array<long>"
        ).drop("text")
    )
    earliest = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    nodes = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(earliest, first("bands").alias("bands"))
    )
    nodes = checkpoint_to_storage(
        nodes.select(
            monotonically_increasing_id().alias("node"), "digest", "first.*", "bands"
        )
    )

    node_components = _with_component(
        nodes.drop("bands"), "node", _find_components(docs, nodes, similarity), "group"
    )
    canonical_docs = skew_join(
        node_components,
        checkpoint_to_storage(node_components.groupBy("group").agg(earliest)),
        ["group"],
    ).select("digest", "first")
    members = skew_join(
        signatures.drop("bands"),
        checkpoint_to_storage(canonical_docs),
        ["digest"],
        "left",
    )
    doc_key = struct(*DOCUMENT_KEY, "doc_id")
    canonical_key = coalesce("first", doc_key)
    result_columns = [
        canonical_key["doc_id"].alias("component_id"),
        canonical_key.eqNullSafe(doc_key).alias("kept"),
    ]
    return checkpoint_to_storage(
        members.groupBy(*DOCUMENT_KEY, "n_shingles", *result_columns).agg(
            count("*").alias("n_rows")
        )
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Only the first document of each component is kept. A text without words matches nothing, not even
    another such text. A component containing only null ids has a null id. Duplicate rows count as one document
    and get the same result; see the package documentation for other edge cases.
    """
    temp_col = temp_column_name()
    return flatten_struct(
        left_join_as_struct(
            docs, _assign_components(docs, similarity).drop("n_rows"), temp_col
        ),
        temp_col,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with columns unchanged and duplicate rows reduced to one."""
    temp_col = temp_column_name()
    duplicates = _assign_components(docs, similarity).filter("NOT kept OR n_rows > 1")
    flagged = left_join_as_struct(
        docs,
        duplicates.select(*DOCUMENT_KEY, "kept", struct(*DOCUMENT_KEY).alias("key")),
        temp_col,
        sparse=True,
    )
    repeated_rows = flagged.filter(flagged[temp_col]["kept"])
    row_number = F.row_number().over(Window.partitionBy(temp_col).orderBy(temp_col))
    deduplicated = repeated_rows.withColumn(temp_col, row_number).filter(
        col(temp_col) == 1
    )
    return (
        flagged.filter(flagged[temp_col].isNull())
        .drop(temp_col)
        .union(deduplicated.drop(temp_col))
    )
