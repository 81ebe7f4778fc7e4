"""Near-duplicate clustering with MinHash LSH candidates and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes are bucketed in tensored MinHash tables. Half keys unique to one node are dropped first,
   so most unique documents never enter a table.
3. Each bucket member is compared with only two hubs: the most central member, which best matches
   edited copies, and the smallest, which best matches documents built around a shared passage.
4. A bucket is resolved once all its members are in one connected component. Exact prefix filtering
   finds any remaining edges in the other buckets, so no bucket is capped or expanded to all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm.facts import broadcast_if_small
from starloom.llm.minhash import (
    SKETCH_TYPE,
    TensoredBands,
    build_shingle_sets,
    table_keys,
)
from starloom.llm.prefix_filter import find_cross_component_candidates
from starloom.llm.workers import make_text_udf
from starloom.operators.components import connected_components
from starloom.operators.joins import skew_aware_join, with_group_aggregates
from starloom.storage.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard similarity threshold for near-duplicate detection.

    Two texts match if the similarity of their shingle sets is at least `percent`. Words are split
    on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` words has its
    whole word sequence as its only shingle. MinHash misses a pair exactly at the threshold with
    probability at most `max_miss`, and more similar pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the percentage is 1 to 100"
            )

    def links(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check each pair's exact similarity against the threshold. Texts must contain words."""
        left, right = (
            build_shingle_sets(texts, self.shingle_words)
            for texts in (left_texts, right_texts)
        )
        pairs = zip(left.lists(), right.lists(), strict=True)
        overlap = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return pa.array(
            100 * overlap >= self.percent * (left.sizes + right.sizes - overlap)
        )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document (`doc_id`, `text`) to a near-duplicate cluster.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept`. `component_id` is the minimum id in
    the document's connected component, and `kept` is true for the document with that id. Null
    texts and texts without words match nothing. Rows are deduplicated by id, keeping the text with
    the lowest hash. Rows with a null id are dropped, and other columns are ignored.
    """
    sketches = _compute_sketches(documents, similarity)
    clusters = materialize_with_cleanup(
        documents.sparkSession, lambda: _classes(documents, sketches, similarity)
    )
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(clusters, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop rows whose id `cluster_near_duplicates` marks as a duplicate, preserving all columns."""

    def find_duplicate_ids() -> DataFrame:
        clusters = _classes(
            documents, _compute_sketches(documents, similarity), similarity
        )
        return clusters.filter(col("doc_id") != col("component_id")).select("doc_id")

    duplicate_ids = broadcast_if_small(
        materialize_with_cleanup(documents.sparkSession, find_duplicate_ids)
    )
    return documents.join(
        duplicate_ids, documents.doc_id == duplicate_ids.doc_id, "left_anti"
    )


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    bands = TensoredBands.for_threshold(similarity.percent / 100, similarity.max_miss)
    sketch_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: bands.sketch(build_shingle_sets(texts, similarity.shingle_words)),
        SKETCH_TYPE,
    )
    return materialize(
        _deduplicate_by_id(documents, sketch_udf("text")).select("doc_id", "value.*")
    )


def _deduplicate_by_id(documents: DataFrame, value: Column) -> DataFrame:
    """Return `value` from the row with the lowest text hash for each non-null id."""
    projected = documents.select(
        "doc_id", value.alias("value"), xxhash64("text").alias("order")
    )
    selected_value = min_by("value", "order").alias("value")
    return (
        projected.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(selected_value)
    )


def _classes(
    documents: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `doc_id` and `component_id` for documents with at least one near duplicate."""
    non_empty = sketches.filter(col("n_shingles") > 0)
    nodes = materialize(
        non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            first("n_shingles").alias("n_shingles"),
            first("half_keys").alias("half_keys"),
        )
    )
    star_edges = materialize(_build_star_edges(nodes))
    texts = materialize(_get_candidate_texts(documents, star_edges))
    initial_components = connected_components(
        _verify_candidates(star_edges.select("node", "hub"), texts, similarity)
    )
    unresolved = materialize(
        texts.join(_find_unresolved_nodes(star_edges, initial_components), "node")
    )
    remaining_edges = _verify_candidates(
        _find_remaining_candidates(unresolved, similarity), unresolved, similarity
    )

    duplicate_nodes = nodes.filter(col("copies") > 1).drop("half_keys")
    exact_duplicates = skew_aware_join(
        non_empty.select("doc_id", "digest"),
        duplicate_nodes,
        ["digest"],
        "inner",
        "copies",
    )
    edges = remaining_edges.union(initial_components).union(
        exact_duplicates.select("doc_id", "node")
    )
    component_id = F.min("node").alias("component_id")
    clusters = with_group_aggregates(
        connected_components(edges), "component", component_id
    )
    return clusters.select(col("node").alias("doc_id"), "component_id")


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Build an edge from each `node` to each `hub` of the buckets it shares with other nodes.

    `crowded` is true if any bucket producing the edge has more than two members. Near duplicates
    collide in most tables but have few distinct hubs, so the result is far smaller than the tables.
    """
    half_keys = nodes.select(
        "node", "n_shingles", explode("half_keys").alias("half_key")
    )
    size = count("*").alias("size")
    is_shared = col("size") > 1
    entries = (
        with_group_aggregates(half_keys, "half_key", size, having=is_shared)
        .groupBy("node", "n_shingles")
        .agg(
            sort_array(collect_list("half_key")).alias("half_keys"),
            F.sum("size").alias("agreements"),
        )
        .withColumn("table_key", explode(table_keys(col("half_keys"))))
        .drop("half_keys")
    )
    central_node = F.max(struct("agreements", "node"))["node"].alias("centre")
    smallest_node = F.max(struct(-col("n_shingles"), "agreements", "node"))[
        "node"
    ].alias("smallest")
    has_multiple_pairs = col("size") > 2
    hubs = when(has_multiple_pairs, array("centre", "smallest")).otherwise(
        array("centre")
    )
    return (
        with_group_aggregates(
            entries, "table_key", size, central_node, smallest_node, having=is_shared
        )
        .withColumn("hub", explode(hubs))
        .groupBy("node", "hub")
        .agg(bool_or(has_multiple_pairs).alias("crowded"))
    )


def _get_candidate_texts(documents: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Return each candidate `node` with its `text`, which is under half its shingles' size."""
    candidate_ids = broadcast_if_small(star_edges.select(col("node").alias("doc_id")))
    texts = documents.select("doc_id", "text").join(
        candidate_ids, "doc_id", "left_semi"
    )
    return _deduplicate_by_id(texts, col("text")).toDF("node", "text")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold.

    Put high-degree nodes in the second column. Each row already carries one text by the second
    join, so adaptive query execution can detect and split the skewed partitions.
    """
    pairs = candidates.toDF("a", "b").filter(col("a") != col("b"))
    for side in ("a", "b"):
        pairs = pairs.join(
            texts.select("node", "text").toDF(side, f"text_{side}"), side
        )
    is_similar_udf = make_text_udf(texts.sparkSession, similarity.links, "boolean")
    return pairs.filter(is_similar_udf("text_a", "text_b")).select("a", "b")


def _find_unresolved_nodes(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes of star graphs that span multiple components.

    Two-member buckets are skipped because their only pair has already been compared.
    """
    labelled_edges = (
        star_edges.filter("crowded")
        .join(components, "node", "left")
        .select("hub", "node", coalesce("component", "node").alias("component"))
    )
    spans_components = (F.min("component") < F.max("component")).alias("is_mixed")
    unresolved = with_group_aggregates(
        labelled_edges, "hub", spans_components, having=col("is_mixed")
    )
    return unresolved.select("node", "component").distinct()


def _find_remaining_candidates(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    shingle_set_udf = make_text_udf(
        unresolved.sparkSession,
        lambda texts: build_shingle_sets(texts, similarity.shingle_words).to_arrow(),
        "array<long>",
    )
    shingle_sets = unresolved.select(
        "node", "component", shingle_set_udf("text").alias("shingles")
    )
    return find_cross_component_candidates(
        materialize(shingle_sets), similarity.percent
    )
