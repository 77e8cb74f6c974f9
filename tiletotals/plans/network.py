"""Road graph analysis across tile borders. These jobs skip missing and corrupt tiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.quadtree import tile_number
from tiletotals.operators.components import connected_components
from tiletotals.operators.payloads import read_segments
from tiletotals.settings import ROAD_LAYER, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.workspace import checkpoint


def road_graph(source: Catalog, layer: str, version: int) -> DataFrame:
    """Return one edge per `segment_id`, with its nodes `a` and `b`, its tile and its `length`.

    Segments with an unknown id or node are dropped. The rest are deduplicated, keeping the first
    by tile and position. When tiles share a payload, only the first tile can contain that
    occurrence, so each payload is decoded once.
    """
    first_tile = F.min("partition_id").alias("partition_id")
    refs = source.manifest(layer, version).groupBy("payload_ref").agg(first_tile)
    fields = ["segment_id", "start_node", "end_node", "length"]
    occurrence = F.expr(
        "struct(partition_id, pos, start_node AS a, end_node AS b, length)"
    )
    return (
        read_segments(refs, source.payloads(), fields)
        .filter("segment_id <> 0 AND start_node <> 0 AND end_node <> 0")
        .groupBy("segment_id")
        .agg(F.min(occurrence).alias("copy"))
        .select("segment_id", "copy.*")
        .drop("pos")
    )


def junction_degrees(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER, version: int = VERSION
) -> DataFrame:
    """Count nodes by degree: 1 is a dead end, 3 or more is a junction.

    `n_border_nodes` counts the nodes whose segments are in more than one tile.
    """
    nodes = (
        _explode_endpoints(road_graph(Catalog(spark, catalog), layer, version))
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            (F.min("partition_id") != F.max("partition_id")).alias("on_border"),
        )
    )
    return nodes.groupBy("degree").agg(
        F.count("*").alias("n_nodes"), F.count_if("on_border").alias("n_border_nodes")
    )


def connected_road_networks(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER, version: int = VERSION
) -> DataFrame:
    """Summarise connected components, keyed by their smallest node id, to find isolated roads."""
    edges = road_graph(Catalog(spark, catalog), layer, version).drop("segment_id")
    labelled = connected_components(edges.withColumn("place", tile_number()), "place")
    node_stats = (
        _explode_endpoints(labelled)
        .groupBy("component")
        .agg(
            F.min("node").alias("network_id"), F.count_distinct("node").alias("n_nodes")
        )
    )
    edge_stats = labelled.groupBy("component").agg(
        F.count("*").alias("n_segments"),
        F.count_distinct("partition_id").alias("n_tiles"),
        F.sum("length").alias("length_m"),
    )
    return node_stats.join(edge_stats, "component").drop("component")


def continuous_road_stretches(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER, version: int = VERSION
) -> DataFrame:
    """Chain segments into stretches between junctions, keyed by their smallest segment id.

    A stretch continues through every node of degree 2. `is_ring` is true if all of its nodes
    have degree 2.
    """
    segments = checkpoint(road_graph(Catalog(spark, catalog), layer, version))
    # Build a graph with segments as vertices and degree-2 road nodes as the edges between them.
    segment_links = (
        _explode_endpoints(segments.withColumn("place", tile_number()))
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.min("segment_id").alias("a"),
            F.max("segment_id").alias("b"),
            F.min("place").alias("place"),
        )
        .filter("degree = 2")
        .select("a", "b", "place")
    )
    stretch_labels = (
        connected_components(segment_links, "place")
        .select(F.explode(F.array("a", "b")).alias("segment_id"), "component")
        .groupBy("segment_id")
        .agg(F.min("component").alias("stretch"), F.count("*").alias("n_joints"))
    )
    return (
        segments.join(stretch_labels, "segment_id", "left")
        .groupBy(F.coalesce("stretch", "segment_id").alias("stretch"))
        .agg(
            F.min("segment_id").alias("stretch_id"),
            F.count("*").alias("n_segments"),
            F.count_distinct("partition_id").alias("n_tiles"),
            F.sum("length").alias("length_m"),
            F.expr("bool_and(n_joints <=> 2) AS is_ring"),
        )
        .drop("stretch")
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.withColumn("node", F.explode(F.array("a", "b"))).drop("a", "b")
