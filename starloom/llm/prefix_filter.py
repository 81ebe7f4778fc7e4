"""Exact prefix filtering for similar sets in different components, without enumerating all pairs.

Given a global shingle order, two sets can meet a Jaccard threshold only if their first common
shingle is in both prefixes (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). Rare shingles sort first, so a passage shared by many documents produces no
candidate pair unless it makes up almost all of both documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from starloom.operators.joins import with_group_aggregates
from starloom.storage.scratch import materialize

# Sets sharing a shingle are split into tiles of about this size to spread the join across tasks.
_TILE_SIZE = 256


def find_cross_component_candidates(
    shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return a superset of the cross-component pairs (`a`, `b`) that meet the Jaccard threshold.

    `shingle_sets` must be materialized and have the columns `node`, `component` and `shingles`.
    """
    prefixes = materialize(
        _apply_positional_filter(
            _build_prefixes(shingle_sets, threshold_pct), threshold_pct
        )
    )
    # Every cross-component pair has a member outside the shingle's largest component, so that
    # component never needs a self-join, however large it is.
    entries = with_group_aggregates(
        prefixes,
        "shingle",
        count("*").alias("sets"),
        _spans_components(),
        mode("component", deterministic=True).alias("largest"),
        having=col("crosses"),
    ).withColumn("inside", col("component") == col("largest"))
    num_tiles = ceil(col("sets") / _TILE_SIZE)
    tile_id = pmod(xxhash64("node"), num_tiles)
    all_tile_ids = sequence(lit(0), num_tiles - 1)
    member = struct("node", "component", "inside", "size", "left")
    salted_entries = entries.select("shingle", tile_id.alias("tile"), member.alias("x"))
    replicated_entries = entries.filter(~col("inside")).select(
        "shingle", explode(all_tile_ids).alias("tile"), member.alias("y")
    )
    max_overlap = least("x.left", "y.left")
    return (
        salted_entries.join(replicated_entries, ["shingle", "tile"])
        .filter(col("x.inside") | (col("x.component") < col("y.component")))
        .filter(
            (100 + threshold_pct) * max_overlap
            >= threshold_pct * (col("x.size") + col("y.size"))
        )
        .select(col("x.node").alias("a"), col("y.node").alias("b"))
        .distinct()
    )


def _build_prefixes(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix shingles, where `left` counts that shingle and all later ones.

    Shingles that occur in only one component sort first and can be omitted.
    """
    size = F.size("shingles").cast("long").alias("size")
    entries = shingle_sets.select(
        "node", "component", size, explode("shingles").alias("shingle")
    )
    frequency = count("*").alias("sets")
    return (
        with_group_aggregates(
            entries, "shingle", frequency, _spans_components(), having=col("crosses")
        )
        .groupBy("node", "component", "size")
        .agg(
            sort_array(collect_list(struct("sets", "shingle")), asc=False).alias("tail")
        )
        .select(
            "node",
            "component",
            "size",
            posexplode("tail.shingle").alias("later", "shingle"),
        )
        .withColumn("left", col("later").cast("long") + 1)
        .filter(100 * col("left") >= threshold_pct * col("size"))
        .drop("later")
    )


def _apply_positional_filter(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep entries with enough remaining shingles to match the smallest set with that shingle."""
    entries = with_group_aggregates(
        prefixes, "shingle", F.min("size").alias("smallest")
    )
    can_match = (100 + threshold_pct) * col("left") >= threshold_pct * (
        col("size") + col("smallest")
    )
    return entries.filter(can_match).drop("smallest")


def _spans_components() -> Column:
    return (F.min("component") < F.max("component")).alias("crosses")
