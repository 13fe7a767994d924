"""Connected components and ancestor lists, computed in a number of iterations logarithmic in the longest path.

Each iteration is checkpointed to shared storage, which keeps query plans small and lets a job survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from fleetmuster.operators.joins import lookup_join
from fleetmuster.sources.scratch import ScratchSpace

# At or below this many edges (a few megabytes), single-task union-find is faster than further iterations.
UNION_FIND_MAX_EDGES = 100_000


def build_star_edges(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Build edges (`a`, `b`) connecting `node_col` values that share a `link_col` value, as a star, not pairwise."""
    df = df.select(link_col, F.col(node_col).alias("a")).distinct()
    hubs = (
        df.groupBy(link_col)
        .agg(F.min("a").alias("b"), count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    return (
        lookup_join(df, hubs, link_col, "inner", counts=hubs)
        .filter(F.col("a") != F.col("b"))
        .select("a", "b")
    )


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, max_local_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return (`node`, `component`) for each node with an edge (`a`, `b`) to another; `component` is a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): every
    node merges into the neighbour with the lowest hash, which shrinks any graph by a constant factor per iteration.
    Intermediate and final results are materialised in `scratch`.
    """
    edges, edge_count = scratch.keep_counting(_normalize_edges(edges), lit(True))
    contractions = []
    while edge_count > max_local_edges:
        contraction = scratch.keep(_find_min_neighbours(edges, seed=len(contractions)))
        contractions.append(contraction)
        relabelled = scratch.keep(_relabel_nodes(edges, "a", contraction).distinct())
        edges, edge_count = scratch.keep_counting(
            _normalize_edges(_relabel_nodes(relabelled, "b", contraction)), lit(True)
        )

    components = edges.toDF("node", "component")
    if edge_count:
        components = scratch.keep(
            components.coalesce(1).mapInArrow(_union_find, components.schema)
        )
    for contraction in reversed(contractions):
        components = scratch.keep(_relabel_nodes(contraction, "component", components))
    return components


def find_ancestors(tree: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return (`node_col`, `ancestor`) rows pairing each node with itself and all of its ancestors.

    A null or unknown parent ends a path, and cycles are traversed once. Each iteration doubles the path length.
    """
    scratch = ScratchSpace(tree.sparkSession, "ancestors")
    paths = tree.select(
        F.col(node_col).alias("start"),
        array(node_col).alias("passed"),
        F.col(parent_col).alias("next"),
    )
    unfinished = True
    while unfinished:
        next_paths = paths.toDF("next", "passed_later", "after")
        visited = coalesce(array_union("passed", "passed_later"), F.col("passed"))
        extended_paths = paths.join(next_paths, "next", "left").select(
            "start",
            visited.alias("passed"),
            when(~array_contains(visited, F.col("after")), F.col("after")).alias(
                "next"
            ),
        )
        paths, unfinished = scratch.keep_counting(
            extended_paths, F.col("next").isNotNull()
        )
    return paths.select(
        F.col("start").alias(node_col), explode("passed").alias("ancestor")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), col).alias("hash"), F.col(col).alias("end"))
        for col in ("a", "b")
    ]
    return (
        edges.select(
            least(*endpoints).alias("offer"), explode(array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(F.min("offer")["end"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label from `components`, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df,
        components.select(
            F.col("node").alias(column), F.col("component").alias("_name")
        ),
        column,
    )
    return joined.withColumn(column, coalesce("_name", column)).select(*df.columns)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents, schema = {}, None

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        schema = batch.schema
        for endpoints in zip(*batch.to_pydict().values(), strict=True):
            min_root, max_root = sorted(map(find_root, endpoints))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema=schema
        )
