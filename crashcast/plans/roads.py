"""Feature propagation, graph convolution and junction delay prediction on the road network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from crashcast.functions.sql import finite_or_null
from crashcast.models.deployed import load_plain_network
from crashcast.models.linear import fit_linear
from crashcast.operators.graph import Graph
from crashcast.operators.splits import with_holdout
from crashcast.sources.tables import read_table
from crashcast.workspace import materialize

__all__ = [
    "propagate_road_features",
    "graph_convolution_scores",
    "predict_junction_delay",
]

NODE_FEATURE_DIM = 8


def _build_road_graph(spark: SparkSession, tables: str) -> Graph:
    return Graph.build(
        read_table(spark, tables, "road_nodes"),
        read_table(spark, tables, "road_links"),
        NODE_FEATURE_DIM,
    )


def _propagate_two_hops(graph: Graph) -> DataFrame:
    first_hop = materialize(
        graph.hop(graph.nodes, "features", "hop1", NODE_FEATURE_DIM)
    )
    return graph.hop(first_hop, "hop1", "hop2", NODE_FEATURE_DIM)


def propagate_road_features(spark: SparkSession, tables: str) -> DataFrame:
    """Propagate each junction's traffic features one and two hops through the road network."""
    return _propagate_two_hops(_build_road_graph(spark, tables)).select(
        "node_id", "degree", "hop1", "hop2"
    )


def graph_convolution_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every junction with the deployed graph model."""
    network = load_plain_network(
        read_table(spark, tables, "saved_models"), "graph", NODE_FEATURE_DIM, 1
    )
    return (
        _build_road_graph(spark, tables)
        .convolve(network)
        .selectExpr("node_id", "output[0] AS score")
    )


def predict_junction_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear regression on junction and neighbourhood traffic features, and predict every junction's delay."""
    nodes = materialize(
        _propagate_two_hops(_build_road_graph(spark, tables)).selectExpr(
            "node_id",
            f"{finite_or_null('delay')} AS delay",
            "concat(features, hop1, hop2) AS inputs",
        )
    )
    df = with_holdout(nodes, ["node_id"], isnotnull("delay"))
    return df.withColumn(
        "predicted", fit_linear(df.filter("split = 'train'"), "inputs", "delay")
    ).drop("inputs")
