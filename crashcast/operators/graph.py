"""Message passing on an undirected, weighted graph with symmetric normalization (Kipf and Welling, 2017)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, zeroifnull

from crashcast.functions.sql import finite_or_null, number
from crashcast.functions.vectors import (
    array_from_template,
    is_finite_vector,
    map_vectors,
)
from crashcast.models.network import Network
from crashcast.operators.joins import lookup, estimate_vector_table_bytes
from crashcast.workspace import materialize

_EDGE_COLUMNS = ("node_id", "other")


@dataclass(frozen=True)
class Graph:
    """A graph of valid ``nodes`` with their ``degree``, and the ``edges`` between them, stored in both directions."""

    nodes: DataFrame
    edges: DataFrame
    n_nodes: int

    @classmethod
    def build(cls, nodes: DataFrame, raw_edges: DataFrame, dim: int) -> "Graph":
        """Build a graph of nodes with ``dim`` finite ``features``, keeping the maximum positive edge weight per pair.

        Every node has an implicit self-loop of weight 1, which counts toward its degree but is not stored.
        """
        valid_nodes = nodes.filter(is_finite_vector("features", dim))
        n_nodes = valid_nodes.count()
        endpoints = ("src_node", "dst_node")
        pairs = (
            raw_edges.filter(f"src_node != dst_node AND {finite_or_null('weight')} > 0")
            .groupBy(
                least(*endpoints).alias("node_id"), greatest(*endpoints).alias("other")
            )
            .agg(F.max("weight").alias("weight"))
        )
        valid_edges = pairs
        for key in _EDGE_COLUMNS:
            node_ids = valid_nodes.select(col("node_id").alias(key))
            size_bytes = estimate_vector_table_bytes(n_nodes, 0)
            valid_edges = lookup(
                valid_edges,
                node_ids,
                [key],
                table_bytes=size_bytes,
                row_key=_EDGE_COLUMNS,
                key_counts_from=pairs,
            )
        bidirectional_sql = (
            "stack(2, node_id, other, other, node_id) AS (node_id, other)"
        )
        edges = materialize(valid_edges.selectExpr(bidirectional_sql, "weight"))
        degrees = edges.groupBy("node_id").agg(F.sum("weight").alias("degree"))
        with_degree = valid_nodes.join(degrees, "node_id", "left").withColumn(
            "degree", 1 + zeroifnull("degree")
        )
        return cls(materialize(with_degree), edges, n_nodes)

    def hop(
        self, nodes: DataFrame, input_col: str, output_col: str, dim: int
    ) -> DataFrame:
        """Propagate the vectors in ``input_col`` one hop into ``output_col``. ``nodes`` is scanned twice.

        High-degree nodes are salted in the sender join, and incoming messages are pre-aggregated before the shuffle.
        """
        message = array_from_template(f"{input_col}[{{i}}] / sqrt(degree)", dim)
        senders = nodes.select(col("node_id").alias("other"), message.alias("message"))
        size_bytes = estimate_vector_table_bytes(self.n_nodes, dim)
        message_sums = (
            lookup(
                self.edges,
                senders,
                ["other"],
                table_bytes=size_bytes,
                row_key=_EDGE_COLUMNS,
            )
            .groupBy("node_id")
            .agg(
                array_from_template("sum(weight * message[{i}])", dim).alias(
                    "_received"
                )
            )
        )
        result = array_from_template(
            f"{input_col}[{{i}}] / degree + zeroifnull(_received[{{i}}]) / sqrt(degree)",
            dim,
        )
        return (
            nodes.join(message_sums, "node_id", "left")
            .withColumn(output_col, result)
            .drop("_received")
        )

    def convolve(self, network: Network) -> DataFrame:
        """Compute each node's ``output`` with a graph convolution forward pass, propagating one hop per layer."""
        nodes = self.nodes.select("node_id", "degree", col("features").alias("output"))
        for depth, (weights, bias) in enumerate(network.layers, 1):
            units = [f"output[{i}] + {number(offset)}" for i, offset in enumerate(bias)]
            if depth < len(network.layers):
                units = [f"greatest({unit}, 0)" for unit in units]
            nodes = self._weighted_hop(nodes, weights).withColumn(
                "output", expr(f"array({', '.join(units)})")
            )
        return nodes.drop("degree")

    def _weighted_hop(self, nodes: DataFrame, weights: np.ndarray) -> DataFrame:
        """Apply a layer's weights and propagate one hop. The two commute, so propagation uses the smaller dimension."""
        n_inputs, n_outputs = weights.shape
        projection = map_vectors(lambda vectors: vectors @ weights, "output")
        if n_outputs < n_inputs:
            return self.hop(
                materialize(nodes.withColumn("output", projection)),
                "output",
                "output",
                n_outputs,
            )
        return self.hop(materialize(nodes), "output", "output", n_inputs).withColumn(
            "output", projection
        )
