"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from barkeep.operators.skew import get_rows_per_task, skew_join
from barkeep.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node in the undirected edges (`a`, `b`), ignoring self-loops.

    Each iteration merges every node into the neighbour that sorts first under a newly seeded hash. This removes a
    constant fraction of the nodes for any graph shape, so even a long chain takes a logarithmic number of
    iterations. Once the remaining edge count fits in one task, that task completes the labelling. Each component
    uses an arbitrary one of its nodes as its ID.
    """
    links = materialize(_normalize_edges(edges))
    merge_maps = []
    while links.count() > get_rows_per_task(edges.sparkSession):
        merge_maps.append(materialize(_find_merge_targets(links, seed=len(merge_maps))))
        partly_relabelled = materialize(
            _relabel_endpoint(links, "a", "b", merge_maps[-1])
        )
        links = materialize(
            _normalize_edges(
                _relabel_endpoint(partly_relabelled, "b", "a", merge_maps[-1])
            )
        )

    labels = links.groupBy(lit("rest")).applyInArrow(
        _label_components, links.toDF("node", "component").schema
    )
    for merge_map in reversed(merge_maps):
        joined = skew_join(
            merge_map,
            labels.toDF("component", "final"),
            ["component"],
            spread_by=["node"],
            how="left",
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in the component of each node 0 to `n_nodes` - 1, given edges from `a` to `b`."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _label_components(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*links["a"].chunks, *links["b"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    roots = find_component_roots(len(nodes), *np.split(endpoints.indices.to_numpy(), 2))
    return pa.table({"node": nodes, "component": nodes.take(roots)})


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _find_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("turn"), col(endpoint).alias("node")
        )

    candidates = links.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _relabel_endpoint(
    links: DataFrame, endpoint: str, other_endpoint: str, merge_map: DataFrame
) -> DataFrame:
    joined = skew_join(
        links,
        merge_map.withColumnRenamed("node", endpoint),
        [endpoint],
        spread_by=[other_endpoint],
    )
    return joined.select(col("component").alias(endpoint), other_endpoint)
