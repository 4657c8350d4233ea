"""Connected components of a graph.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). They shorten paths geometrically and never increase the
edge count. Before each iteration, the components within each partition are also contracted locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from lakeworks.operators.joins import LookupTable
from lakeworks.workspace import iteration_store, materialize


def connected_components(
    edges_df: DataFrame, edges_in_memory: int = 2_000_000
) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node ID it is connected to.

    ``edges_df`` has two integer columns and is treated as undirected. The smallest node of each
    component is omitted from the result. A task buffers about ``edges_in_memory`` edges at a time.
    """
    endpoints = [col(name).cast("bigint") for name in edges_df.columns]
    links_df = edges_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    links_df = links_df.filter("node != parent").distinct()
    checkpoint = iteration_store(edges_df.sparkSession, "components")
    while True:
        links_df = checkpoint(_contract_per_partition(links_df, edges_in_memory))
        if _is_star_forest(links_df):
            return links_df.withColumnRenamed("parent", "component")
        links_df = _small_star(materialize(_large_star(links_df)))


def _min_parents(links_df: DataFrame) -> DataFrame:
    return materialize(links_df.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's own minimum parent, if it has one."""
    grandparent_lookup = LookupTable(
        _min_parents(links_df).withColumnRenamed("node", "parent"), ["parent"]
    )
    relinked_df = grandparent_lookup.join(links_df).select(
        "node", coalesce("least", "parent").alias("parent")
    )
    return relinked_df.distinct()


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    joined_df = LookupTable(_min_parents(links_df), ["node"]).join(links_df)
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return True if no node has multiple parents and every parent is a root."""
    roles_by_id = links_df.unpivot([], ["node", "parent"], "role", "id").groupBy("id")
    is_child = col("role") == "node"
    counts_df = roles_by_id.agg(
        count_if(is_child).alias("parents"), count("*").alias("links")
    )
    return counts_df.filter("parents > 0 AND links > 1").isEmpty()


def _contract_per_partition(links_df: DataFrame, edges_in_memory: int) -> DataFrame:
    """Replace each partition's links with star graphs that preserve connectivity."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in (0, 1) for batch in batches]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        pairs = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while pairs.size:
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            pairs = root[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        is_child = nodes != nodes[root]
        return pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[root][is_child]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_in_memory:
                yield build_stars(buffer)
                buffer, num_edges = [], 0
        if buffer:
            yield build_stars(buffer)

    return links_df.mapInArrow(contract_partition, "node bigint, parent bigint")
