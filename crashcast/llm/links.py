"""Count links between similar rows and cluster them into connected components without emitting a row per pair.

Exact duplicates are first collapsed into one node. Each group of candidate nodes is split into blocks of bounded size,
and each pair of blocks forms a tile that one task compares. A tile returns one row per linked node, with its link
count and the root of its connected component within that tile.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from crashcast.llm.batches import Columns, map_groups
from crashcast.llm.components import connected_components, merge_labels
from crashcast.llm.corpus import adaptive_join, rank_to_id, checkpoint_and_clean_shuffle

LINK_SCHEMA = "node long, n_links long, other long"

# Takes a tile and the row indices of its left and right blocks, and returns a boolean matrix of linked pairs.
Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Return one ``node`` per non-null ``digest``: its lowest-``rank`` row, with the row count as ``copies``."""
    other_columns = [name for name in df.columns if name not in ("digest", "rank")]
    grouped = df.filter("digest IS NOT NULL").groupBy("digest")
    deduplicated = grouped.agg(
        F.min(struct("rank", *other_columns)).alias("first"), count("*").alias("copies")
    )
    return checkpoint_and_clean_shuffle(
        deduplicated.select(
            monotonically_increasing_id().alias("node"), "digest", "first.*", "copies"
        )
    )


def with_block_counts(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Add ``n_blocks``, the rounded-up sum of ``block_fraction`` per ``group``, and drop single-member groups."""
    sizes = members.groupBy("group").agg(
        ceil(F.sum(block_fraction)).alias("n_blocks"), count("*").alias("size")
    )
    return adaptive_join(
        members,
        checkpoint_and_clean_shuffle(sizes.filter("size > 1").drop("size")),
        ["group"],
        spread_by=["node"],
    )


def _block_id(n_blocks_col: str = "n_blocks") -> Column:
    return pmod(xxhash64("node"), n_blocks_col)


def _expand_block_pairs(members: DataFrame) -> DataFrame:
    """Assign block pairs so that every pair of nodes in a group is compared exactly once."""
    return members.withColumns(
        {"block": _block_id(), "facing": sequence(lit(0), col("n_blocks") - 1)}
    )


def _map_tiles(
    members: DataFrame,
    compare: Comparison,
    summarize: Callable[[pa.Table, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Compare each ``block`` with those listed in ``facing``, and ``summarize`` each tile's linked row indices."""
    tiles = members.withColumn("facing", explode("facing"))
    tiles = tiles.withColumns(
        {"low": least("block", "facing"), "high": greatest("block", "facing")}
    )

    def process_tile(tile: pa.Table) -> Columns:
        blocks = tile["block"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        is_linked = compare(tile, left, right)
        left_indices, right_indices = np.nonzero(
            np.triu(is_linked, 1) if low == high else is_linked
        )
        return summarize(tile, left[left_indices], right[right_indices])

    return map_groups(
        tiles.drop("facing", "n_blocks"), ["group", "low", "high"], process_tile, schema
    )


def linked_members(members: DataFrame, compare: Comparison) -> DataFrame:
    """Return the ``group`` and ``node`` of each ``with_block_counts`` row that has a link within its group."""

    def select_linked(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> Columns:
        is_linked = np.zeros(len(tile), bool)
        is_linked[left] = is_linked[right] = True
        return {name: tile[name].to_numpy()[is_linked] for name in ("group", "node")}

    return _map_tiles(
        _expand_block_pairs(members), compare, select_linked, "group long, node long"
    ).distinct()


def _summarize_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> Columns:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = nodes[merge_labels(np.arange(len(tile)), left, right)]
    is_linked = n_links > 0
    return {
        "node": nodes[is_linked],
        "n_links": n_links[is_linked].astype(np.int64),
        "other": roots[is_linked],
    }


def count_links(members: DataFrame, compare: Comparison) -> DataFrame:
    """Count links among ``with_block_counts`` rows per tile and node, weighted by the other node's ``copies``."""
    return _map_tiles(
        _expand_block_pairs(members), compare, _summarize_links, LINK_SCHEMA
    )


def _expand_pairs_outside_largest_component(
    members: DataFrame, components: DataFrame, block_fraction: Column
) -> DataFrame:
    """Assign block pairs that cover all node pairs in a group, except those within its largest component."""
    labeled = checkpoint_and_clean_shuffle(
        members.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    component_sizes = labeled.groupBy("group", "component").agg(
        F.sum(block_fraction).alias("load")
    )
    largest_components = component_sizes.groupBy("group").agg(
        F.max(struct("load", "component"))["component"].alias("core"),
        ceil(F.sum("load") - F.max("load")).alias("n_outer"),
    )
    joined = adaptive_join(
        labeled,
        checkpoint_and_clean_shuffle(largest_components.filter("n_outer > 0")),
        ["group"],
        spread_by=["node"],
    )
    is_outside = col("component") != col("core")
    block = when(is_outside, _block_id("n_outer")).otherwise(
        col("n_outer") + _block_id()
    )
    n_paired = col("n_outer") + when(is_outside, col("n_blocks")).otherwise(0)
    return joined.select(
        *members.columns,
        block.alias("block"),
        sequence(lit(0), n_paired - 1).alias("facing")
    )


def find_spanning_links(
    members: DataFrame,
    block_fraction: Column,
    with_content: Callable[[DataFrame], DataFrame],
    compare: Comparison,
) -> DataFrame:
    """Find enough links to produce the same components as ``count_links``. The schema matches, but counts may differ.

    Each block is first compared only with itself and its two neighbors, which already connects a dense cluster of near
    duplicates. Only nodes outside a group's largest component are then compared with the whole group, so the cost of a
    dense cluster is linear rather than quadratic in its size. ``with_content`` adds the columns that ``compare`` needs
    after blocks are assigned.
    """
    adjacent_blocks = array_distinct(
        array(*(pmod(_block_id() + offset, "n_blocks") for offset in (-1, 0, 1)))
    )
    ring = members.withColumns({"block": _block_id(), "facing": adjacent_blocks})
    links = _map_tiles(with_content(ring), compare, _summarize_links, LINK_SCHEMA)
    pending = members.filter(col("n_blocks") > size(adjacent_blocks))
    if pending.isEmpty():
        return links
    links = checkpoint_and_clean_shuffle(links)
    remaining = _expand_pairs_outside_largest_component(
        pending, connected_components(links), block_fraction
    )
    return links.union(
        _map_tiles(with_content(remaining), compare, _summarize_links, LINK_SCHEMA)
    )


def with_components(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component`` and its minimum rank (``first``) to rows that have ``rank`` and ``digest``.

    A row without links has a null component, and its own rank as ``first``.
    """
    links = checkpoint_and_clean_shuffle(links)
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    link_counts = link_counts.join(connected_components(links), "node")
    linked_nodes = (
        nodes.select("node", "digest", "rank", "copies")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "rank",
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    linked_nodes = checkpoint_and_clean_shuffle(linked_nodes.filter("n_links > 0"))
    min_ranks = checkpoint_and_clean_shuffle(
        linked_nodes.groupBy("component").agg(F.min("rank").alias("first"))
    )
    labeled = checkpoint_and_clean_shuffle(
        adaptive_join(
            linked_nodes.drop("rank"), min_ranks, ["component"], spread_by=["digest"]
        )
    )
    df = adaptive_join(
        df, labeled, ["digest"], spread_by=["rank", spark_partition_id()], how="left"
    )
    return df.withColumns(
        {"n_links": zeroifnull("n_links"), "first": coalesce("first", "rank")}
    )


def component_report(df: DataFrame, id_col: str, component_col: str) -> DataFrame:
    """Select the id, ``n_links``, minimum id in the component and ``kept`` flag of each ``with_components`` row."""
    is_representative = col("first") == col("rank")
    return df.select(
        rank_to_id("rank").alias(id_col),
        "n_links",
        rank_to_id("first").alias(component_col),
        is_representative.alias("kept"),
    )
