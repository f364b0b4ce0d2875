"""Connected components for graphs of any diameter."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.operators.joins import lookup
from tablewright.scratch import materialize

# Number of Arrow batches a task processes at once: two million edges at Spark's default batch size.
_BATCHES_IN_MEMORY = 200


def group_linked_members(
    df: DataFrame, member_col: str, link_col: str, alias: str
) -> DataFrame:
    """Group members that are connected, directly or transitively, by shared ``link_col`` values.

    Return one row per non-null member, with the smallest member of its group as ``alias``. Null links
    create no edges. Each member is connected only to the smallest member with the same link, so a link
    with n members needs n edges rather than n squared. ``df`` is scanned several times.
    """
    links = df.where(all_not_null(member_col, link_col))
    member_bounds = links.groupBy(link_col).agg(
        F.min(member_col).alias("_hub"), F.max(member_col).alias("_last")
    )
    hubs = materialize(member_bounds.where("_hub != _last").drop("_last"))
    components = connected_components(
        lookup(links, hubs, [link_col], "inner").select(member_col, "_hub")
    )
    members = df.select(member_col).where(F.isnotnull(member_col)).distinct()
    return lookup(members, components.toDF(member_col, alias), [member_col]).withColumn(
        alias, F.coalesce(alias, member_col)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of a two-column edge list with the smallest node in its ``component``.

    The graph is contracted until no edges remain. In each iteration, every task merges the nodes that are
    connected within its partition. Labels are chosen by a new random ranking, which eliminates a constant
    fraction of the nodes per iteration even on a path graph, so the number of iterations is logarithmic.
    """
    edges = materialize(_normalize_edges(edges.toDF("node", "neighbour")))
    levels: list[DataFrame] = []
    while not edges.isEmpty():
        node_labels = materialize(_merge_neighbours(edges, seed=len(levels)))
        levels.append(node_labels)
        for endpoint in ("node", "neighbour"):
            edges = (
                lookup(edges, node_labels.toDF(endpoint, "_new"), [endpoint])
                .withColumn(endpoint, F.col("_new"))
                .drop("_new")
            )
        edges = materialize(_normalize_edges(edges))
    if not levels:
        return edges.toDF("node", "component")

    labels = levels.pop()
    for level in reversed(levels):
        resolved = lookup(level, labels.toDF("label", "_final"), ["label"])
        labels = materialize(
            resolved.select("node", F.coalesce("_final", "label").alias("label"))
        )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, ["label"]).select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    return (
        edges.where("node != neighbour")
        .select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``label``, which is either the node itself or another node in its component."""
    ranked_edges = edges.union(edges.select("neighbour", "node")).select(
        "*",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
            for endpoint in ("node", "neighbour")
        ),
    )
    # Rebalancing co-locates each node's edges but splits those of a high-degree node across several tasks.
    local_labels = ranked_edges.hint("rebalance", "node").mapInArrow(
        _label_locally, edges.toDF("node", "label").schema
    )
    return local_labels.groupBy("node").agg(
        F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
    )


def _label_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label both endpoints of each edge with the lowest-ranked node reachable through this task's edges.

    This lets a task merge all neighbours of a high-degree node at once, regardless of that node's rank.
    """
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["node"].chunks + edges["neighbour"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [edges["node_rank"].to_numpy(), edges["neighbour_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        node_ids = endpoints.dictionary.take(rank_order)
        nodes, neighbours = np.split(np.argsort(rank_order)[codes], 2)
        labels = _union_find(nodes, neighbours, len(node_ids))
        yield pa.record_batch(
            [node_ids, node_ids.take(labels)], names=["node", "label"]
        )


def _union_find(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node index to the smallest in its component, using vectorized union-find with pointer jumping."""
    roots = np.arange(num_nodes)
    while not np.array_equal(left, right):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
