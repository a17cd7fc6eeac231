"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task computes the components of bounded chunks of edges. Each node is assigned
a leader: the first of its locally connected nodes in a pseudo-random order that changes per iteration.
Edge endpoints are then replaced by their leaders. This shrinks any graph by a constant factor on average,
so the number of iterations grows with the logarithm of a component's size rather than with its diameter.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.operators.joins import MIN_HOT_ROWS, find_hot_keys, salted_lookup
from annalake.storage.scratch import stage, stage_and_measure
from annalake.workers import ship_package

EDGES_PER_TASK = 500_000

_EDGE_COLUMNS = ("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a (`node`, `component`) row for each node in a two-column edge table.

    Each component is identified by one of its nodes. Nodes must be non-null numbers or strings.
    """
    ship_package(edges.sparkSession)
    iterations = _contract(edges.toDF(*_EDGE_COLUMNS))
    components = iterations.pop()[0].select("node", F.col("leader").alias("component"))
    for leaders, may_be_skewed in reversed(iterations):
        leader_components = components.withColumnRenamed("node", "leader")
        joined = salted_lookup(
            leaders,
            leader_components,
            ["leader"],
            "node",
            hot=None if may_be_skewed else {},
        )
        components = stage(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return components


def min_node_per_component(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node in `range(num_nodes)` to its component's smallest node, given edges `(left[i], right[i])`."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        unmerged_mask = left != right
        left = left[unmerged_mask]
        right = right[unmerged_mask]
    return parents


def _contract(edges: DataFrame) -> list[tuple[DataFrame, bool]]:
    """Contract the graph, returning each iteration's (`node`, `leader`) table and whether `leader` may be skewed."""
    iterations = []
    for iteration in count():
        edges, edge_metrics = stage_and_measure(
            edges.select(F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS))
            .toDF(*_EDGE_COLUMNS)
            .distinct()
        )
        leaders, leader_metrics = stage_and_measure(
            _assign_leaders(edges, edge_metrics["rows"], iteration),
            degree=F.max("degree"),
            disputed=F.count_if("disputed"),
        )
        leaders = leaders.select("node", "leader")
        iterations.append((leaders, leader_metrics["rows"] >= MIN_HOT_ROWS))
        if not leader_metrics["disputed"]:
            return iterations
        endpoints = edges.select(F.explode(F.array(*_EDGE_COLUMNS)).alias("end"))
        hot_keys = (
            find_hot_keys(endpoints, ["end"])
            if leader_metrics["degree"] >= MIN_HOT_ROWS
            else {}
        )
        edges_with_node_leader = salted_lookup(
            edges, leaders, ["node"], "neighbour", "inner", hot_keys
        )
        edges_with_both_leaders = salted_lookup(
            edges_with_node_leader,
            leaders.toDF("neighbour", "other"),
            ["neighbour"],
            "node",
            "inner",
            hot_keys,
        )
        edges = (
            edges_with_both_leaders.where(F.col("leader") != F.col("other"))
            .select("leader", "other")
            .toDF(*_EDGE_COLUMNS)
        )


def _assign_leaders(edges: DataFrame, rows: int, iteration: int) -> DataFrame:
    """Return each node's leader and degree, and whether different chunks assigned it different leaders."""
    hash_columns = [
        F.xxhash64(column, F.lit(str(iteration))).alias(f"{column}_draw")
        for column in _EDGE_COLUMNS
    ]
    node_type = edges.schema["node"].dataType.simpleString()
    chunk_leaders = (
        edges.select(*_EDGE_COLUMNS, *hash_columns)
        .coalesce(max(1, math.ceil(rows / EDGES_PER_TASK)))
        .mapInArrow(
            partial(_assign_leaders_by_chunk, size=EDGES_PER_TASK),
            f"node {node_type}, leader {node_type}, draw long, degree long",
        )
    )
    return chunk_leaders.groupBy("node").agg(
        F.min_by("leader", F.struct("draw", "leader")).alias("leader"),
        F.sum("degree").alias("degree"),
        (F.min("leader") != F.max("leader")).alias("disputed"),
    )


def _assign_leaders_by_chunk(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, size):
        hashes = np.concatenate(
            [chunk[f"{column}_draw"].to_numpy() for column in _EDGE_COLUMNS]
        )
        hash_order = np.argsort(hashes, kind="stable")
        # Dictionary encoding indexes nodes by first appearance, so node indices follow hash order.
        encoded_nodes = (
            pa.concat_arrays(
                [chunk[column].combine_chunks() for column in _EDGE_COLUMNS]
            )
            .take(hash_order)
            .dictionary_encode()
        )
        node_indices = np.empty(len(hashes), np.int64)
        node_hashes = np.empty(len(encoded_nodes.dictionary), np.int64)
        node_indices[hash_order] = encoded_nodes.indices.to_numpy()
        node_hashes[node_indices] = hashes
        leader_indices = min_node_per_component(
            *np.split(node_indices, 2), len(node_hashes)
        )
        columns = [
            encoded_nodes.dictionary,
            encoded_nodes.dictionary.take(leader_indices),
            node_hashes[leader_indices],
            np.bincount(node_indices),
        ]
        yield pa.record_batch(columns, ["node", "leader", "draw", "degree"])


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into Arrow tables of at most `size` rows."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while buffer.num_rows >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer
