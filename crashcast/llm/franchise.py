"""Gibbs sampling of a hierarchical Pitman-Yor language model (Teh, 2006) over a grid of bigrams.

The sampler uses the Chinese restaurant franchise representation. Each context word is a restaurant whose customers are
the words that follow it. Each of its tables adds a customer to the parent restaurant, which all contexts share, and
the parent's tables draw from a uniform base distribution.

A sweep has two phases. First, each vocabulary partition (``part``) aggregates its restaurants' table counts, resamples
the parent's table counts, and draws the auxiliary new-table weights and parent word weights. Given these weights the
table counts of all bigrams are independent, so each grid cell then resamples its own. A bigram seen once always has
one table and is excluded from the sweeps.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from crashcast.llm.batches import batch_builder, map_groups
from crashcast.llm.bigram_grid import Pairs, pack, unpack
from crashcast.llm.corpus import checkpoint_and_clean_shuffle
from crashcast.llm.seating import sample_tables

# Messages between cells and partitions. ``kind`` identifies the payload, and ``totals`` holds sums for the model.
MESSAGE_SCHEMA = (
    "part long, cell long, kind string, arrays array<binary>, totals array<double>"
)
MIN_WEIGHT = 1e-30


class Message(NamedTuple):
    """A row matching ``MESSAGE_SCHEMA``."""

    part: int | None
    cell: int | None
    kind: str
    arrays: list[bytes]
    totals: list[float] | None = None


@dataclass(frozen=True)
class PitmanYor:
    """Discount and strength hyperparameters for both levels, and the number of burn-in and sampling sweeps."""

    discount: float = 0.85
    strength: float = 20.0
    parent_discount: float = 0.6
    parent_strength: float = 20.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        discounts = (self.discount, self.parent_discount)
        strengths = (self.strength, self.parent_strength)
        if not (
            0 < min(discounts)
            and max(discounts) < 1
            and min(strengths) > 0
            and self.samples > 0 <= self.burn_in
        ):
            raise ValueError(
                "Discounts must be between 0 and 1, and strengths and the number of samples positive"
            )


@dataclass(frozen=True)
class Franchise:
    """Global statistics of a fitted model: token count, vocabulary size, and the parent's totals per sample."""

    settings: PitmanYor
    n_tokens: int
    n_words: int
    parent_customers: np.ndarray
    parent_tables: np.ndarray

    def probabilities(
        self,
        pairs: Pairs,
        tables: np.ndarray,
        context_stats: list[np.ndarray],
        word_stats: list[np.ndarray],
    ) -> np.ndarray:
        """Return the predictive probability of each bigram, averaged over the samples.

        ``tables`` has a row per sample for the repeated bigrams. The cell's statistics come from ``fit_franchise``.
        """
        settings, (customers, *context_tables), (_, *parent_stats) = (
            self.settings,
            context_stats,
            word_stats,
        )
        numerator = np.where(pairs.counts > 0, pairs.counts - settings.discount, 0)
        numerator[pairs.counts > 1] -= settings.discount * (tables.mean(0) - 1)
        for sample, (word_customers, word_tables) in enumerate(
            zip(parent_stats[::2], parent_stats[1::2])
        ):
            parent_backoff = (
                settings.parent_strength
                + settings.parent_discount * self.parent_tables[sample]
            )
            parent_probs = (
                word_customers
                - settings.parent_discount * word_tables
                + parent_backoff / (self.n_words + 1)
            )
            parent_probs /= settings.parent_strength + self.parent_customers[sample]
            backoff = settings.strength + settings.discount * context_tables[sample]
            numerator += (
                backoff[pairs.context_of]
                * parent_probs[pairs.word_of]
                / settings.samples
            )
        return numerator / (settings.strength + customers[pairs.context_of])


def get_message_arrays(messages: pa.Table, kind: str) -> list[list[np.ndarray]]:
    """Return the unpacked arrays of every message of the given kind."""
    return [
        unpack(arrays)
        for row_kind, arrays in zip(messages["kind"].to_pylist(), messages["arrays"])
        if row_kind == kind
    ]


def _as_columns(messages: Iterable[Message]) -> dict[str, list]:
    messages = list(messages)
    return {
        name: [getattr(message, name) for message in messages]
        for name in Message._fields
    }


def _exchange_messages(
    own: DataFrame,
    received: DataFrame,
    key: str,
    handler: Callable[[pa.Table, pa.Table], Iterable[Message]],
) -> DataFrame:
    """Cogroup each partition or cell with its incoming messages, and return the messages that ``handler`` emits."""
    build = batch_builder(MESSAGE_SCHEMA)
    cogrouped = own.groupBy(key).cogroup(
        received.filter(col(key).isNotNull()).groupBy(key)
    )
    return cogrouped.applyInArrow(
        lambda state, messages: pa.table(build(_as_columns(handler(state, messages)))),
        MESSAGE_SCHEMA,
    )


def _emit_cell_messages(
    cells: DataFrame, emit: Callable[[int, Pairs], Iterable[Message]]
) -> DataFrame:
    build = batch_builder(MESSAGE_SCHEMA)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, arrays in zip(batch["cell"].to_pylist(), batch["arrays"]):
                yield build(_as_columns(emit(cell, Pairs(*unpack(arrays)))))

    return cells.select("cell", "arrays").mapInArrow(process_batches, MESSAGE_SCHEMA)


def _build_sum_messages(
    cell: int, side: int, pairs: Pairs, *weights: np.ndarray
) -> list[Message]:
    """Build messages containing the cell's keys and its bigram weights summed by context and by word."""
    row, column = divmod(cell, side)
    axes = (
        (row, "contexts", pairs.contexts, pairs.context_of),
        (column, "words", pairs.words, pairs.word_of),
    )
    return [
        Message(
            part,
            cell,
            kind,
            pack(
                [
                    keys,
                    *(
                        np.bincount(key_indices, weight, len(keys))
                        for weight in weights
                    ),
                ]
            ),
        )
        for part, kind, keys, key_indices in axes
    ]


def _iter_requests(
    messages: pa.Table, keys: np.ndarray
) -> Iterator[tuple[int, str, np.ndarray, list[np.ndarray]]]:
    """Yield the cell, kind, indices into ``keys`` and sums of each message from ``_build_sum_messages``."""
    for cell, kind, arrays in zip(
        messages["cell"].to_pylist(), messages["kind"].to_pylist(), messages["arrays"]
    ):
        if kind != "tables":
            requested_keys, *sums = unpack(arrays)
            yield cell, kind, np.searchsorted(keys, requested_keys), sums


def _build_vocabulary(cells: DataFrame, side: int) -> DataFrame:
    """Build each partition's sorted keys, with training counts and distinct bigram counts as context and as word."""

    def aggregate_part(messages: pa.Table) -> dict[str, list]:
        keys = np.unique_counts(
            np.concatenate([unpack(arrays)[0] for arrays in messages["arrays"]])
        ).values
        sums = {
            kind: np.zeros((2, len(keys)), np.int64) for kind in ("contexts", "words")
        }
        for _, kind, indices, partial_sums in _iter_requests(messages, keys):
            sums[kind][:, indices] += partial_sums
        (counts, word_pair_counts), context_pair_counts = (
            sums["words"],
            sums["contexts"][1],
        )
        totals = [float(counts.sum()), float(np.count_nonzero(counts))]
        arrays = pack([keys, counts, context_pair_counts, word_pair_counts])
        return _as_columns(
            [Message(messages["part"][0].as_py(), None, "vocabulary", arrays, totals)]
        )

    sums = _emit_cell_messages(
        cells,
        lambda cell, pairs: _build_sum_messages(
            cell, side, pairs, pairs.counts, pairs.counts > 0
        ),
    )
    return checkpoint_and_clean_shuffle(
        map_groups(sums, ["part"], aggregate_part, MESSAGE_SCHEMA)
    )


def _sum_totals(messages: DataFrame, n: int) -> list[float]:
    return list(
        messages.agg(*(zeroifnull(F.sum(col("totals")[i])) for i in range(n))).first()
    )


def _update_part(
    vocabulary: pa.Table,
    messages: pa.Table,
    settings: PitmanYor,
    sweep: int,
    pull: float,
) -> list[Message]:
    """Run the first phase of a sweep for one partition. ``pull`` is the parent's new-table weight per word."""
    part = vocabulary["part"][0].as_py()
    rng = np.random.default_rng([settings.seed, sweep, 0, part])
    keys, _, context_tables, word_customers = unpack(vocabulary["arrays"][0])
    requests = list(_iter_requests(messages, keys))
    for _, kind, indices, (extra_tables,) in requests:
        (context_tables if kind == "contexts" else word_customers)[
            indices
        ] += extra_tables

    word_tables = sample_tables(
        word_customers,
        np.full(len(word_customers), pull),
        settings.parent_discount,
        rng,
    )
    weights = {
        "contexts": settings.discount
        * rng.gamma(settings.strength / settings.discount + context_tables),
        "words": rng.gamma(word_customers - settings.parent_discount * word_tables)
        + pull * (word_customers > 0),
    }
    totals = [
        float(word_customers.sum()),
        float(word_tables.sum()),
        weights["words"].sum(),
    ]
    table_counts = messages.filter(messages["kind"].to_numpy() == "tables")
    return [
        Message(
            part,
            None,
            "state",
            pack([context_tables, word_customers, word_tables]),
            totals,
        ),
        *(
            Message(
                None,
                cell,
                kind,
                pack([weights[kind][indices].astype(np.float32).view(np.uint32)]),
            )
            for cell, kind, indices, _ in requests
        ),
        *(Message(**row | {"part": None}) for row in table_counts.to_pylist()),
    ]


def _build_seating_messages(
    cell: int, side: int, pairs: Pairs, tables: np.ndarray
) -> list[Message]:
    """Build messages summing the tables beyond each bigram's first, plus the table counts to store with the sweep."""
    return [
        *_build_sum_messages(cell, side, pairs, tables - 1),
        Message(cell // side, cell, "tables", pack([tables])),
    ]


def _resample_cell(
    repeated: pa.Table,
    messages: pa.Table,
    side: int,
    settings: PitmanYor,
    sweep: int,
    parent_weight: float,
) -> list[Message]:
    """Run the second phase of a sweep: resample the table counts of one cell's repeated bigrams."""
    cell = repeated["cell"][0].as_py()
    pairs = Pairs(*unpack(repeated["arrays"][0]))
    weight_bits = (
        get_message_arrays(messages, kind)[0][0].astype(np.uint32)
        for kind in ("contexts", "words")
    )
    context_weights, word_weights = (
        bits.view(np.float32).astype(float) for bits in weight_bits
    )
    weights = np.maximum(
        context_weights[pairs.context_of] * word_weights[pairs.word_of] / parent_weight,
        MIN_WEIGHT,
    )
    rng = np.random.default_rng([settings.seed, sweep, 1, cell])
    return _build_seating_messages(
        cell, side, pairs, sample_tables(pairs.counts, weights, settings.discount, rng)
    )


def _build_replies(own: pa.Table, messages: pa.Table) -> Iterator[Message]:
    """Yield the training counts of each cell's requested keys, followed by their per-sample statistics."""
    ((keys, counts, *_),) = get_message_arrays(own, "vocabulary")
    states = get_message_arrays(own.sort_by("sweep"), "state")
    stats = {
        "contexts": [state[0] for state in states],
        "words": [array for state in states for array in state[1:]],
    }
    for cell, kind, indices, _ in _iter_requests(messages, keys):
        yield Message(
            None, cell, kind, pack(values[indices] for values in (counts, *stats[kind]))
        )


def fit_franchise(
    cells: DataFrame, side: int, settings: PitmanYor
) -> tuple[Franchise, DataFrame]:
    """Run the Gibbs sampler, starting from one table per bigram, and return the model and its per-cell statistics.

    The statistics are messages keyed by ``cell``, of the kinds "tables" (one per sample), "contexts" and "words".
    """
    vocabulary = _build_vocabulary(cells, side)
    n_tokens, n_words = map(int, _sum_totals(vocabulary, 2))
    repeated = checkpoint_and_clean_shuffle(
        cells.select("cell", col("repeated").alias("arrays")).hint("rebalance")
    )
    seating = _emit_cell_messages(
        repeated,
        lambda cell, pairs: _build_seating_messages(
            cell, side, pairs, np.ones_like(pairs.counts)
        ),
    )

    rng = np.random.default_rng(settings.seed)
    samples = vocabulary.withColumn("sweep", lit(0))
    parent_totals = []
    parent_tables = n_words
    for sweep in range(settings.burn_in + settings.samples + 1):
        shape = settings.parent_strength / settings.parent_discount + parent_tables
        new_table_weight = settings.parent_discount * rng.gamma(shape) / (n_words + 1)
        update = partial(
            _update_part, settings=settings, sweep=sweep, pull=new_table_weight
        )
        state = checkpoint_and_clean_shuffle(
            _exchange_messages(vocabulary, seating, "part", update)
        )
        parent_customers, parent_tables, weight_sum = _sum_totals(state, 3)
        resample = partial(
            _resample_cell,
            side=side,
            settings=settings,
            sweep=sweep,
            parent_weight=weight_sum + new_table_weight,
        )
        seating = _exchange_messages(
            repeated, state.filter("kind != 'tables'"), "cell", resample
        )
        if sweep > settings.burn_in:
            samples = samples.union(
                state.filter("kind IN ('state', 'tables')").withColumn(
                    "sweep", lit(sweep)
                )
            )
            parent_totals.append((parent_customers, parent_tables))

    requests = _emit_cell_messages(
        cells, lambda cell, pairs: _build_sum_messages(cell, side, pairs)
    )
    replies = checkpoint_and_clean_shuffle(
        _exchange_messages(
            samples.filter("part IS NOT NULL"), requests, "part", _build_replies
        )
    )
    cell_stats = replies.union(samples.filter("kind = 'tables'").drop("sweep")).select(
        "cell", "kind", "arrays"
    )
    return (
        Franchise(settings, n_tokens, n_words, *np.array(parent_totals).T),
        cell_stats,
    )
