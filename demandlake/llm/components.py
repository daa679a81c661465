"""Connected components: in memory for small graphs within a task, and distributed for graphs of any size."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.salting import group_totals, join_totals, add_salt
from demandlake.scratch import CheckpointChain, materialize


def spanning_edges(links: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("other", "node"))


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    links = add_salt(links, "other")
    min_neighbour = F.min(F.least("node", "other")).alias("lowest")
    return join_totals(links, group_totals(links, ["node"], min_neighbour), ["node"])


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(links)).where(
        "other > node"
    )
    return larger_neighbours.select("other", "lowest").toDF("node", "other")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(links).select(source_node, "lowest").toDF("node", "other")
    )


def _contract_edges(links: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(links))).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    bounds = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("other").alias("low"), F.max("other").alias("high"))
    )
    return bounds.where("low < node AND low < high").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count and
    converge in a number of steps that grows with the log of the component size. Self-loops and edges with a null
    endpoint are ignored.
    """
    links = links.select(F.greatest(*links.columns), F.least(*links.columns)).toDF(
        "node", "other"
    )
    checkpoints = CheckpointChain(links.sparkSession)
    links = checkpoints.store(links.where("node != other").distinct)
    while not _is_star_forest(links):
        links = checkpoints.store(partial(_contract_edges, links))
    return links.union(links.select("other", "other").distinct()).toDF("node", "root")
