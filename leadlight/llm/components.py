"""Distributed connected components using local contraction (Lacki et al., 2018)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from leadlight.llm.corpus import shuffle_join, checkpoint_to_storage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the ``(one, other)`` edges.

    A component's id is one of its nodes. Each iteration merges every node into its lowest-hash neighbour
    and keeps only edges between distinct nodes, so the graph shrinks geometrically. The edges of
    high-degree nodes are reduced before any shuffle.
    """
    components = None
    for iteration in itertools.count():
        endpoints = edges.select(
            explode(array("one", "other")).alias("node"), "one", "other"
        )
        # Change the hash salt every two iterations: two collapse a star, and a new order breaks up long chains.
        src_hash, dst_hash = (
            xxhash64(col_name, lit(iteration // 2)) for col_name in ("one", "other")
        )
        min_hash_node = min_by(
            when(src_hash < dst_hash, col("one")).otherwise(col("other")),
            least(src_hash, dst_hash),
        )
        merge_map = checkpoint_to_storage(
            endpoints.groupBy("node").agg(min_hash_node.alias("component"))
        )
        components = (
            merge_map
            if components is None
            else checkpoint_to_storage(
                map_to_components(components, "component", merge_map)
            )
        )
        contracted_edges = map_to_components(
            map_to_components(edges, "one", merge_map), "other", merge_map
        )
        edges = checkpoint_to_storage(
            contracted_edges.filter(col("one") != col("other")).distinct()
        )
        if edges.isEmpty():
            return components


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unmatched nodes are left unchanged."""
    lookup_df = components.select(
        col("node").alias(column), col("component").alias("_component")
    )
    mapped_df = shuffle_join(df, lookup_df, column, "left").withColumn(
        column, coalesce("_component", column)
    )
    return mapped_df.select(*df.columns)
