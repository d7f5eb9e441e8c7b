"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from crashcast.llm.batches import batch_builder
from crashcast.llm.corpus import adaptive_join, checkpoint_and_clean_shuffle
from crashcast.session import StrategyThreshold

LABEL_SCHEMA = "node long, component long"


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of ``left[i]`` and ``right[i]``. Each component is labelled with its smallest index."""
    labels = labels.copy()
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _label_in_one_task(edges: DataFrame) -> DataFrame:
    build = batch_builder(LABEL_SCHEMA)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
            for batch in batches
        ]
        if endpoints:
            nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
            labels = merge_labels(np.arange(len(nodes)), *node_idx.reshape(2, -1))
            yield build({"node": nodes, "component": nodes[labels]})

    return edges.coalesce(1).mapInArrow(label_partition, LABEL_SCHEMA)


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each non-isolated ``node`` in the edges (``node``, ``other``) with a representative of its ``component``.

    Each round contracts every node to the minimum of itself and its neighbours under a random ordering, shrinking the
    graph by a constant factor regardless of diameter (Łącki, Mirrokni and Włodarczyk, 2018). High-degree nodes are
    aggregated before the shuffle and salted in joins. Once the remaining edges fit in one task, union-find is used.
    """
    canonical_edges = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    edges = checkpoint_and_clean_shuffle(
        canonical_edges.filter("node != other").distinct()
    )
    if edges.count() <= StrategyThreshold.ROWS_PER_TASK.of(edges.sparkSession):
        return checkpoint_and_clean_shuffle(_label_in_one_task(edges))

    min_endpoint = least(
        *(
            struct(xxhash64(col, lit(level)), F.col(col).alias("end"))
            for col in edges.columns
        )
    )
    candidates = edges.select(
        min_endpoint.alias("offer"), explode(array("node", "other")).alias("node")
    )
    parents = checkpoint_and_clean_shuffle(
        candidates.groupBy("node").agg(F.min("offer")["end"].alias("parent"))
    )
    for _ in range(2):
        with_parents = adaptive_join(edges, parents, ["node"], spread_by=["other"])
        edges = with_parents.select(
            F.col("other").alias("node"), F.col("parent").alias("other")
        ).distinct()
    parent_components = connected_components(edges, level + 1).withColumnRenamed(
        "node", "parent"
    )
    labelled = adaptive_join(
        parents, parent_components, ["parent"], spread_by=["node"], how="left"
    )
    return checkpoint_and_clean_shuffle(
        labelled.select("node", coalesce("component", "parent").alias("component"))
    )
