"""One half-step of alternating least squares (ALS): solve for one side's factors with the other side's fixed.

Ratings are partitioned into cells of bounded size. Each factor vector of the other side is shuffled once to each cell
that needs it, regardless of its rating count there. Heavily rated ids are grouped, and each group's ratings are sharded
across cells by the other side's id, so one copy of a vector serves the whole group. Ratings are not reshuffled between
iterations, and each updated vector is emitted with its destination cells, which avoids a shuffle for a routing join.

Each id gets the unique vector that minimizes its squared loss. Partial normal equations from different cells are
summed before solving, so the result does not depend on how the ratings are partitioned.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from crashcast.functions.vectors import to_matrix
from crashcast.models.blocks import partition_count, exclude_imports_from_gc
from crashcast.operators.joins import lookup, estimate_vector_table_bytes
from crashcast.session import StrategyThreshold
from crashcast.workspace import cached, materialize

# ``values`` holds an id's factors if ``is_solved``, otherwise the upper triangle of its partial normal equations.
_RESULT_SCHEMA = (
    "id bigint, is_solved boolean, cells array<bigint>, values array<double>"
)
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "is_solved": pa.bool_(),
        "cells": pa.list_(pa.int64()),
        "values": pa.list_(pa.float64()),
    }
)
_IDS_PER_BATCH = 2048
# Ids with more ratings than this are grouped. The group size bounds the number of equations emitted per cell.
_HIGH_RATING_COUNT = 256
_IDS_PER_GROUP = 1024

_Result = tuple[int, bool, list[int] | None, np.ndarray]


def _as_batches(results: Iterable[_Result]) -> Iterator[pa.RecordBatch]:
    for batch in batched(results, _IDS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*batch)], _RESULT_ARROW_SCHEMA
        )


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    return np.linalg.solve(equations[:, :-1], equations[:, -1])


def _compute_cell_results(
    ratings: pa.Table, other_factors: pa.Table, rank: int, reg_param: float
) -> Iterator[_Result]:
    """Yield factors or partial normal equations per id in a cell, skipping ratings whose other id has no factors."""
    routes = {}
    if "cells" in ratings.column_names:
        routing_rows = ratings.filter(ratings["other"].is_null())
        routes = dict(
            zip(routing_rows["id"].to_pylist(), routing_rows["cells"].to_pylist())
        )
        ratings = ratings.drop_columns("cells")
    ratings = ratings.append_column(
        "place", pc.index_in(ratings["other"], other_factors["other"].combine_chunks())
    )
    ratings = ratings.drop_null().sort_by([("id", "ascending"), ("other", "ascending")])
    if not len(ratings):
        return
    ids, factor_indices, values = (
        ratings[name].to_numpy() for name in ("id", "place", "rating")
    )
    factors = to_matrix(other_factors["factors"])
    is_whole = ratings["is_whole"][0].as_py()
    penalty = reg_param * np.eye(rank)
    upper = np.triu_indices(rank, m=rank + 1)
    for start, end in pairwise(
        [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
    ):
        vectors = factors[factor_indices[start:end]]
        equations = np.column_stack(
            [vectors.T @ vectors + len(vectors) * penalty, values[start:end] @ vectors]
        )
        yield ids[start], is_whole, routes.get(ids[start]), (
            _solve_normal_equations(equations) if is_whole else equations[upper]
        )


def _solve_from_partials(
    batches: Iterable[pa.RecordBatch], rank: int
) -> Iterator[_Result]:
    """Yield each id's factors, summing and solving any partial normal equations. Input must be sorted by id."""
    rows, columns = np.triu_indices(rank, m=rank + 1)
    results = (
        (entity_id.as_py(), is_solved.as_py(), cells.as_py(), values.values.to_numpy())
        for batch in batches
        for entity_id, is_solved, cells, values in zip(*batch.columns)
    )
    for (entity_id, is_solved, cells), partials in groupby(
        results, itemgetter(0, 1, 2)
    ):
        values = sum(map(itemgetter(3), partials))
        if not is_solved:
            equations = np.empty((rank + 1, rank + 1))
            equations[rows, columns] = equations[columns, rows] = values
            values = _solve_normal_equations(equations[:-1])
        yield entity_id, True, cells, values


@dataclass(frozen=True)
class Side:
    """Ratings partitioned for solving one side of the factorization.

    Attributes:
        ratings: ``id``, ``other`` and ``rating``, partitioned by ``cell``. ``is_whole`` is true if the cell holds all
            the ratings of its ids.
        routes: routing table listing the ``cells`` in which each ``other`` has ratings.
        resident: the ratings cached during alternation. Each cell also has one routing row per ``id``, listing
            the opposite side's ``cells`` that need its factors.
    """

    ratings: DataFrame
    routes: DataFrame
    n_ids: int
    n_partitions: int
    has_split_ids: bool
    resident: DataFrame | None = None

    @classmethod
    def of(cls, ratings: DataFrame, key: str, other_key: str) -> "Side":
        """Partition the ratings and build the routing table for the side whose ids are in column ``key``."""
        df = ratings.select(
            col(key).alias("id"), col(other_key).alias("other"), "rating"
        )
        max_rows = StrategyThreshold.ROWS_PER_TASK.of(ratings.sparkSession)
        id_counts = materialize(df.groupBy("id").count())
        is_grouped = col("count") > min(max_rows, _HIGH_RATING_COUNT)
        totals = (
            zeroifnull(F.sum(when(condition, col("count"))))
            for condition in (is_grouped, ~is_grouped)
        )
        n_ids, n_grouped_ids, n_grouped_rows, n_ungrouped_rows = id_counts.agg(
            count("*"), count_if(is_grouped), *totals
        ).first()

        # Hash ungrouped ids into separate cells, keeping each id's ratings together.
        n_groups = max(math.ceil(n_grouped_ids / _IDS_PER_GROUP), 1)
        n_ungrouped_cells = partition_count(n_ungrouped_rows)
        id_hash = xxhash64("id")
        group = when(is_grouped, n_ungrouped_cells + pmod(id_hash, n_groups)).otherwise(
            pmod(id_hash, n_ungrouped_cells)
        )
        n_shards = when(
            is_grouped, ceil(F.sum("count").over(Window.partitionBy(group)) / max_rows)
        ).otherwise(1)
        assignments = id_counts.select(
            "id", group.alias("group"), n_shards.alias("n_shares")
        )
        df = lookup(
            df,
            assignments,
            ["id"],
            table_bytes=estimate_vector_table_bytes(n_ids, 2),
            row_key=["other"],
        )
        cell = col("group") + (n_ungrouped_cells + n_groups) * pmod(
            xxhash64("other"), "n_shares"
        )
        df = df.select(
            cell.alias("cell"),
            expr("n_shares = 1 AS is_whole"),
            "id",
            "other",
            "rating",
        )

        n_partitions = partition_count(n_grouped_rows + n_ungrouped_rows)
        df = materialize(
            df.filter("other IS NOT NULL").repartition(n_partitions, "cell")
        )
        routes = materialize(
            df.groupBy("other").agg(collect_set("cell")).toDF("other", "cells")
        )
        return cls(df, routes, n_ids, n_partitions, n_grouped_rows > max_rows)

    @contextmanager
    def alternating_with(self, opposite: "Side") -> Iterator["Side"]:
        """Yield this side with its ratings and routes to ``opposite`` cached for repeated solves within the context."""
        id_cells = self.ratings.select("cell", "id").distinct()
        routing_df = id_cells.join(
            opposite.routes.toDF("id", "cells").hint("merge"), "id"
        )
        # Use empty lists, because Arrow takes quadratic time to write a long run of null lists.
        df = self.ratings.withColumn("cells", array()).unionByName(
            routing_df, allowMissingColumns=True
        )
        with cached(
            materialize(df).repartition(self.n_partitions, "cell")
        ) as cached_df:
            # Populate the cache: Spark only uses its partitioning once it is materialized.
            cached_df.count()
            yield replace(self, resident=cached_df)

    def needed(
        self, other_factors: DataFrame, n_other_ids: int, rank: int
    ) -> DataFrame:
        """Replicate the ``factors`` of each ``other`` to every ``cell`` in which it has ratings."""
        size_bytes = estimate_vector_table_bytes(n_other_ids, rank)
        factors_df = other_factors.withColumnRenamed("id", "other")
        if "cells" not in factors_df.columns:
            can_broadcast = size_bytes <= StrategyThreshold.BROADCAST_BYTES.of(
                other_factors.sparkSession
            )
            factors_df = self.routes.join(
                broadcast(factors_df) if can_broadcast else factors_df, "other"
            )
        return factors_df.select(explode("cells").alias("cell"), "other", "factors")

    def solve(
        self, other_factors: DataFrame, n_other_ids: int, rank: int, reg_param: float
    ) -> DataFrame:
        """Solve for the ``factors`` of each ``id`` on this side, reading the other side's factors once.

        The L2 penalty scales with each id's rating count. The result is not materialized, and includes ``cells``
        during alternation.
        """

        def solve_cell(ratings: pa.Table, factors: pa.Table) -> pa.Table:
            exclude_imports_from_gc()
            return pa.Table.from_batches(
                _as_batches(_compute_cell_results(ratings, factors, rank, reg_param)),
                _RESULT_ARROW_SCHEMA,
            )

        ratings = self.resident or self.ratings.repartition(self.n_partitions, "cell")
        factors = self.needed(other_factors, n_other_ids, rank).repartition(
            self.n_partitions, "cell"
        )
        result_df = (
            ratings.groupBy("cell")
            .cogroup(factors.groupBy("cell"))
            .applyInArrow(solve_cell, _RESULT_SCHEMA)
        )
        if self.has_split_ids:
            sorted_df = result_df.repartition("id").sortWithinPartitions("id")
            result_df = sorted_df.mapInArrow(
                lambda batches: _as_batches(_solve_from_partials(batches, rank)),
                _RESULT_SCHEMA,
            )
        return result_df.select(
            "id", col("values").alias("factors"), *(["cells"] if self.resident else [])
        )
