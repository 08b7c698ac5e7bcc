"""Connected components: group members that share a link, directly or transitively."""

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import salted_join
from feedlake.session import shuffle_partitions
from feedlake.sources.storage import materialize

EDGES_PER_TASK = 1_000_000
# These prefixes sort members before links, so the smallest node of a component is always a member.
_MEMBER, _LINK = "a", "b"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Replace a batch of edges with one edge from each non-root node to the smallest node in its local component."""
    endpoints = pa.concat_arrays(edges.columns)
    nodes = endpoints.unique().sort()
    left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], edges.schema.names
    )


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_contract_edges, batches)


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield _contract_edges(pa.concat_batches(batches))


def _link_parents(edges: DataFrame, edge_count: int) -> DataFrame:
    """Repartition edges by node and contract each partition, which connects each node's parents to one another."""
    min_partitions = math.ceil(edge_count / EDGES_PER_TASK)
    has_enough_partitions = shuffle_partitions(edges.sparkSession) >= min_partitions
    by_node = (
        edges.repartition("node")
        if has_enough_partitions
        else edges.repartition(min_partitions, "node")
    )
    return by_node.mapInArrow(_contract_partition, edges.schema)


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("as_parent", "name")
    )
    role_counts = endpoints.groupBy("name").agg(
        (F.sum(1 - F.col("as_parent")) + F.max("as_parent")).alias("roles")
    )
    return role_counts.agg(F.coalesce(F.max("roles"), F.lit(1))).first()[0] == 1


def find_connected_components(
    edges: DataFrame, wanted: Column | None = None
) -> DataFrame:
    """Map each `node` to the smallest node (`parent`) in its connected component. Root nodes have no output row.

    `edges` must have non-null `node` and `parent` columns of the same type, and is read twice. The `wanted` predicate
    can filter out nodes that are never a parent. Each iteration connects the parents of every node and then repoints
    every edge to its grandparent, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so long
    chains converge in few iterations. Each task also contracts its edges locally, which reduces a high-degree node to
    one edge per task and never increases the edge count.
    """
    edges = edges.select("node", "parent")
    edge_count = edges.count()
    edges = _link_parents(edges.mapInArrow(_contract_batches, edges.schema), edge_count)
    edges = materialize(edges if wanted is None else edges.filter(wanted))
    while not _has_converged(edges):
        ancestors = (
            edges.groupBy("node")
            .agg(F.min("parent").alias("grandparent"))
            .withColumnRenamed("node", "parent")
        )
        shortcut_edges = salted_join(
            edges, ancestors, ["parent"], spread_by="node", how="left"
        )
        shortcut_edges = shortcut_edges.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        edges = materialize(_link_parents(shortcut_edges, edge_count))
    return edges


def find_member_components(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Map each member to the smallest member (`root`) in its connected component. Root members have no output row.

    Both columns must be strings. Null links are ignored.
    """
    edges = memberships.select(
        F.concat(F.lit(_LINK), link_col).alias("node"),
        F.concat(F.lit(_MEMBER), member_col).alias("parent"),
    ).dropna()
    roots = find_connected_components(edges, wanted=F.col("node").startswith(_MEMBER))
    return roots.select(
        F.substr("node", F.lit(2)).alias(member_col),
        F.substr("parent", F.lit(2)).alias("root"),
    )
