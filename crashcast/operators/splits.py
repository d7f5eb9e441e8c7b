"""Exact-size random splits and uniform sampling.

Each row's key is hashed to a pseudorandom number, and a split takes the rows with the smallest hashes. Each
split's threshold is found from histograms of the hashes' leading bits. Assigning a split is then a comparison
with a constant, so the input rows are never sorted, shuffled or joined.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, struct, when

from crashcast.functions.draws import RANDOM_BITS, draw, random_uniform
from crashcast.functions.literals import lookup_value
from crashcast.schema import SEED
from crashcast.workspace import materialize

# Each holdout fraction applies to the rows remaining after the previous splits. The rest is "train".
TEST_ONLY = {"test": Fraction(1, 5)}
TEST_AND_VALIDATION = {"test": Fraction(1, 5), "validation": Fraction(1, 10)}

_INITIAL_HISTOGRAM_BITS = 8
_REFINEMENT_BITS = 14

Histogram = dict[int, list[tuple[int, int]]]


def allocate_quotas(n_samples: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``n_samples`` in proportion to ``sizes`` by the largest remainder method. Ties go to the lower key."""
    total = sum(sizes.values()) or 1
    shares = {key: divmod(n_samples * size, total) for key, size in sizes.items()}
    n_remaining = n_samples - sum(base_quota for base_quota, _ in shares.values())
    rounded_up_keys = sorted(shares, key=lambda key: (-shares[key][1], key))[
        :n_remaining
    ]
    return {
        key: base_quota + (key in rounded_up_keys)
        for key, (base_quota, _) in shares.items()
    }


@dataclass
class _ThresholdSearch:
    """Search state for a stratum's ``rank``-th smallest hash among the ``n_rows`` between ``low`` and ``high``."""

    stratum: int
    rank: int
    n_rows: int = 0
    low: int = 0
    high: int = (1 << RANDOM_BITS) - 1

    def narrow(self, histogram: Histogram, shift: int) -> None:
        """Narrow the range to the bucket containing the target hash."""
        for bucket, count in histogram[self.stratum]:
            if bucket << shift < self.low:
                continue
            if self.rank <= count:
                self.n_rows, self.low, self.high = (
                    count,
                    bucket << shift,
                    ((bucket + 1) << shift) - 1,
                )
                return
            self.rank -= count


def _build_histogram(hashes_df: DataFrame, shift: int) -> Histogram:
    """Return sorted (bucket, count) pairs per stratum, bucketing hashes by dropping their lowest ``shift`` bits."""
    buckets = defaultdict(list)
    counts_df = hashes_df.groupBy("stratum", shiftright("draw", shift)).count()
    for stratum, bucket, count in sorted(counts_df.collect()):
        buckets[stratum].append((bucket, count))
    return buckets


def _refine_thresholds(
    searches: Sequence[_ThresholdSearch],
    hashes_df: DataFrame,
    histogram: Histogram,
    shift: int,
) -> None:
    """Narrow every search to one hash. Each new histogram covers only the remaining ranges, so it stays small."""
    while searches:
        for search in searches:
            search.narrow(histogram, shift)
        if shift == 0:
            return
        can_resolve_exactly = (
            max(search.n_rows for search in searches) <= 1 << _REFINEMENT_BITS
        )
        shift = 0 if can_resolve_exactly else max(shift - _REFINEMENT_BITS, 0)
        range_predicates = (
            f"stratum = {s.stratum} AND draw BETWEEN {s.low} AND {s.high}"
            for s in searches
        )
        histogram = _build_histogram(
            hashes_df.filter(" OR ".join(range_predicates)), shift
        )


@dataclass(frozen=True)
class Split:
    """A split assignment: ``side`` evaluates to a row's split name; ``quotas`` holds sizes per split and stratum."""

    side: Column
    quotas: Mapping[str, Mapping[int, int]]

    def size(self, side: str) -> int:
        """Return the number of keys in the named split."""
        return sum(self.quotas[side].values())


def compute_split(
    df: DataFrame,
    key: Sequence[str | Column],
    holdout_fractions: Mapping[str, Fraction] = TEST_ONLY,
    *,
    stratify_by: str | None = None,
    repeated_keys: bool = False,
    seed: int = SEED,
) -> Split:
    """Compute random holdout splits of exact size, rounded up.

    ``stratify_by`` names an integer class column whose proportions are preserved in every split. With
    ``repeated_keys``, distinct keys are sampled, and all rows with the same key go to the same split.
    """
    key_hash = draw(key, seed, "split")
    stratum = col(stratify_by) if stratify_by else lit(0)
    hashes_df = df.select(
        stratum.alias("stratum"), key_hash.alias("draw"), struct(*key).alias("key")
    )
    hashes_df = materialize(
        (hashes_df.distinct() if repeated_keys else hashes_df).drop("key")
    )

    shift = RANDOM_BITS - _INITIAL_HISTOGRAM_BITS
    histogram = _build_histogram(hashes_df, shift)
    remaining = Counter(
        {
            group: sum(count for _, count in buckets)
            for group, buckets in histogram.items()
        }
    )
    quotas = {}
    allocated = Counter()
    searches_by_split = {}
    for split_name, fraction in holdout_fractions.items():
        quotas[split_name] = allocate_quotas(
            math.ceil(remaining.total() * fraction), remaining
        )
        remaining.subtract(quotas[split_name])
        allocated.update(quotas[split_name])
        searches_by_split[split_name] = [
            _ThresholdSearch(group, allocated[group])
            for group, quota in quotas[split_name].items()
            if quota
        ]
    _refine_thresholds(
        [search for searches in searches_by_split.values() for search in searches],
        hashes_df,
        histogram,
        shift,
    )

    split_col = lit("train")
    for split_name in reversed(searches_by_split):
        threshold = lookup_value(
            stratum,
            {search.stratum: search.high for search in searches_by_split[split_name]},
            "bigint",
        )
        split_col = when(key_hash <= threshold, split_name).otherwise(split_col)
    return Split(split_col, {**quotas, "train": dict(remaining)})


def with_holdout(
    df: DataFrame,
    key: Sequence[str | Column],
    is_labelled: Column | None = None,
    *,
    repeated_keys: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for 20% of the labelled rows, ``train`` for the rest, or ``unlabelled``."""
    is_labelled = lit(True) if is_labelled is None else is_labelled
    split = compute_split(
        df.filter(is_labelled), key, repeated_keys=repeated_keys, seed=seed
    )
    return df.withColumn("split", when(is_labelled, split.side).otherwise("unlabelled"))


def sample_rows(
    df: DataFrame, key: Sequence[str], n: int, seed: int = SEED
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, in random order, by taking the smallest random values.

    Large values are filtered out first so that every task does not send its own top ``n`` rows to a single task.
    The probability that the filter drops a row belonging to the sample is below 1e-40.
    """
    random_value = random_uniform(key, seed, "sample")
    prefilter_fraction = (3 * n + 100) / max(df.count(), 1)
    return (
        df.filter(random_value < prefilter_fraction)
        .orderBy(random_value, *key)
        .limit(n)
    )
