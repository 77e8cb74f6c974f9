"""Distributed connected components for graphs of any size.

Tasks first find local components within bounded chunks of nearby edges. For a road network, this
leaves only the links that cross chunk boundaries. The remaining graph is reduced by randomised
contraction (Bögeholz, Brand and Todor, 2020) until it fits in one chunk. The expected number of
iterations is logarithmic for any graph, including long chains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tiletotals.operators.joins import lookup_join
from tiletotals.settings import EDGES_PER_TASK
from tiletotals.workspace import checkpoint


def connected_components(edges_df: DataFrame, locality_col: str) -> DataFrame:
    """Label each edge (`a`, `b`) with `component`, the id of a representative node.

    Edges with similar `locality_col` values should tend to share nodes. This affects performance
    only, not correctness.
    """
    sorted_df = edges_df.repartitionByRange(
        locality_col, "a", "b"
    ).sortWithinPartitions(locality_col)
    labelled_df = checkpoint(_label_local_components(sorted_df.drop(locality_col)))
    # A node is in at most one local component per chunk, so even high-degree nodes have bounded sets.
    links_df = (
        _explode_endpoints(labelled_df)
        .groupBy("node")
        .agg(F.collect_set("component").alias("pieces"))
        .filter(F.size("pieces") > 1)
        .select(F.array_min("pieces").alias("a"), F.explode("pieces").alias("b"))
    )
    return _relabel_nodes(labelled_df, "component", _node_labels(links_df, depth=0))


def _node_labels(links_df: DataFrame, depth: int) -> DataFrame:
    """Return a checkpointed `node` to `label` mapping for every node that has a neighbour."""
    canonical_df = links_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    links_df = checkpoint(canonical_df.filter("a <> b").distinct())
    if links_df.count() <= EDGES_PER_TASK.of(links_df.sparkSession):
        labelled_df = _explode_endpoints(
            _label_local_components(links_df.coalesce(1))
        ).distinct()
        return checkpoint(labelled_df.withColumnRenamed("component", "label"))
    # Each node's leader is whichever of itself and its neighbours has the lowest hash this round.
    candidates_df = links_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
    )
    leader = F.min_by("choice", F.xxhash64(F.lit(depth), "choice")).alias("label")
    leaders_df = checkpoint(candidates_df.groupBy("node").agg(leader))
    contracted_df = _relabel_nodes(
        checkpoint(_relabel_nodes(links_df, "a", leaders_df)), "b", leaders_df
    )
    return checkpoint(
        _relabel_nodes(leaders_df, "label", _node_labels(contracted_df, depth + 1))
    )


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    joined_df = lookup_join(df, lookup_df, [column], df.columns, "left")
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def _explode_endpoints(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.select(F.explode(F.array("a", "b")).alias("node"), "component")


def _label_local_components(edges_df: DataFrame) -> DataFrame:
    """Add `component`, computed independently for each chunk of about `EDGES_PER_TASK` edges."""
    chunk_size = EDGES_PER_TASK.of(edges_df.sparkSession)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, chunk_size):
            labels = _min_component_ids(chunk["a"].to_numpy(), chunk["b"].to_numpy())
            yield from chunk.append_column("component", pa.array(labels)).to_batches()

    schema = StructType([*edges_df.schema.fields, StructField("component", LongType())])
    return edges_df.mapInArrow(label_batches, schema)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += batch.num_rows
        if n_rows >= chunk_size:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _min_component_ids(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each edge's connected component."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return nodes[parent[node_indices[: len(a)]]]
