"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is checkpointed to the shared scratch directory, so lineage stays short and losing an
executor costs at most the current iteration.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.operators.joins import balanced_join
from bedledger.operators.relational import stack
from bedledger.scratch import ScratchDir
from bedledger.session import is_broadcastable

# Number of Arrow batches a task holds in memory at once (10,000 edges per batch by default).
BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, component) row per node linked by the undirected ``edges`` (a, b).

    The component ID is an arbitrary node of the component. Uses randomised contraction (Boegeholz,
    Brand and Todor, ICDE 2020): each node merges into a connected node whose hash is no greater
    than any of its neighbours', so the graph shrinks by a constant factor per iteration until no
    edges remain.
    """
    scratch = ScratchDir(edges.sparkSession)
    edges, num_edges = scratch.measured_table(_simplify_edges(edges), F.count("*"))
    mappings = []
    while num_edges:
        mappings.append(scratch.table(_find_merge_targets(edges, seed=len(mappings))))
        contracted_edges = _relabel(edges, mappings[-1], "a", "b")
        edges, num_edges = scratch.measured_table(
            _simplify_edges(contracted_edges), F.count("*")
        )
    return _compose_mappings(*mappings) if mappings else edges.toDF("node", "component")


def find_terminal_nodes(links: DataFrame) -> DataFrame:
    """Follow ``links`` (node, next) to their terminal nodes, returning (node, end, hops) per link.

    Each node must have at most one outgoing link. Pointer jumping doubles the distance covered in
    each iteration, and a node leaves the active set once it reaches a terminal node. Raises
    ``ValueError`` if the links contain a cycle.
    """
    scratch = ScratchDir(links.sparkSession)
    initial_df = links.select(
        "node", F.col("next").alias("end"), F.lit(1).cast("long").alias("hops")
    )
    active_df, num_active = scratch.measured_table(
        initial_df.withColumn("done", F.lit(False)), F.count("*")
    )
    resolved_dfs = [active_df.limit(0)]
    for _ in range(num_active.bit_length() + 1):
        if num_active == 0:
            break
        pointers_df = stack(*resolved_dfs, active_df).select(
            F.col("node").alias("end"), F.struct("end", "hops", "done").alias("onward")
        )
        advanced_df = balanced_join(active_df, pointers_df, ["end"], "left").select(
            "node",
            F.coalesce("onward.end", "end").alias("end"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.done", F.lit(True)).alias("done"),
        )
        advanced_df, num_active = scratch.measured_table(
            advanced_df, F.count_if(~F.col("done"))
        )
        resolved_dfs.append(advanced_df.filter("done"))
        active_df = advanced_df.filter(~F.col("done"))
    if num_active:
        raise ValueError("the links contain a cycle")
    return stack(*resolved_dfs).drop("done")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node it can reach within any single chunk of edges."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(table["a"].chunks + table["b"].chunks)
            nodes = endpoints.take(
                np.argsort(np.append(table["hash_a"], table["hash_b"]))
            ).unique()
            edge_index = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            parent = np.arange(len(nodes))
            while (edge_index[0] != edge_index[1]).any():
                np.minimum.at(parent, edge_index.max(axis=0), edge_index.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                edge_index = parent[edge_index]
            yield pa.record_batch([nodes, nodes.take(parent)], names=["node", "leader"])

    def hash_node(col_name: str) -> Column:
        return F.xxhash64(col_name, F.lit(seed)).alias(f"hash_{col_name}")

    return (
        edges.select("a", "b", hash_node("a"), hash_node("b"))
        .mapInArrow(find_local_roots, edges.toDF("node", "leader").schema)
        .groupBy("node")
        .agg(F.min_by("leader", hash_node("leader")).alias("component"))
    )


def _compose_mappings(first: DataFrame, *rest: DataFrame) -> DataFrame:
    """Compose node mappings of decreasing size without reshuffling the largest for each one."""
    if not all(map(is_broadcastable, rest)):
        rest = [_compose_mappings(*rest)]
    for mapping in rest:
        first = _relabel(first, mapping, "component")
    return first


def _relabel(df: DataFrame, labels: DataFrame, *col_names: str) -> DataFrame:
    """Replace the nodes in ``col_names`` with their labels, leaving unlabelled nodes unchanged."""
    result = df
    for name in col_names:
        joined_df = balanced_join(
            result, labels.toDF(name, "label"), [name], "left", sample_from=df
        )
        result = joined_df.withColumn(name, F.coalesce("label", name)).drop("label")
    return result
