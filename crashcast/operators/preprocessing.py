"""Convert raw columns into a model's scaled feature vector. Training and scoring share this code path."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crashcast.errors import ModelError
from crashcast.functions.sql import (
    array,
    count_true,
    finite_or_null,
    number,
    quoted,
    text,
    without_codegen,
)
from crashcast.operators.dictionaries import (
    ENTRY_SCHEMA,
    UNKNOWN_CODE,
    CategoryDictionary,
    DictionarySummary,
)
from crashcast.schema import CATEGORY_TYPES
from crashcast.session import run_concurrently
from crashcast.sources import files

# How missing values are imputed. "mean" (stored records): numbers use the column mean and categories become "nan".
# "zero" (requests): both numbers and categories use 0 before scaling.
MissingValueStrategy = Literal["mean", "zero"]
# How unseen categories are encoded: as 0, or as the column's most frequent category.
UnseenCategoryStrategy = Literal["zero", "most_frequent"]


@dataclass(frozen=True)
class ColumnStats:
    """Statistics of a column's finite values. If there are none, all fields except ``deviation`` are None.

    ``deviation`` is the population standard deviation after mean imputation.
    """

    mean: float | None = None
    deviation: float = 0.0
    minimum: float | None = None
    maximum: float | None = None


def measure(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """Compute summary statistics for numeric columns in a single aggregation."""
    if not columns:
        return {}
    stats = dict.fromkeys(columns, ColumnStats())
    stats_df = (
        df.selectExpr(
            f"posexplode({array(f'double({quoted(name)})' for name in columns)})"
        )
        .selectExpr("pos", f"{finite_or_null('col')} AS x")
        .groupBy("pos")
        .agg(
            *map(
                expr,
                (
                    "avg(x)",
                    "sqrt(var_pop(x) * count(x) / count(*))",
                    "min(x)",
                    "max(x)",
                ),
            )
        )
    )
    for pos, mean, stddev, low, high in stats_df.collect():
        stats[columns[pos]] = (
            ColumnStats(low, 0.0, low, high)
            if low == high
            else ColumnStats(mean, stddev, low, high)
        )
    return stats


def impute_means(
    df: DataFrame, stats: Mapping[str, ColumnStats], *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, the mean-imputed ``stats`` columns, and the missing value count as ``n_missing``."""
    values = {name: finite_or_null(f"double({quoted(name)})") for name in stats}
    imputed_exprs = (
        f"coalesce({value}, {number(stats[name].mean)}) AS {quoted(name)}"
        for name, value in values.items()
    )
    n_missing = count_true(f"{value} IS NULL" for value in values.values())
    return df.selectExpr(*keep_cols, *imputed_exprs, f"{n_missing} AS n_missing")


@dataclass(frozen=True)
class Feature:
    """One model input. ``mean`` is None if the training data had no values; the input is then always 0."""

    name: str
    mean: float | None
    scale: float
    categorical: bool

    def scaled_sql(self, value: str) -> str:
        """Return SQL that standardizes ``value``. Nulls map to exactly 0."""
        if self.mean is None:
            return "0D"
        return f"coalesce(({value} - {number(self.mean)}) / {number(self.scale)}, 0D)"


@dataclass(frozen=True)
class _FeatureExpressions:
    """SQL expressions for a feature's unscaled value and its missing-value and unseen-category flags."""

    value: str
    absent: str
    unseen: str = "false"


@dataclass(frozen=True)
class Preprocessor:
    """The fitted order, category codes, means and scales of a model's inputs."""

    features: tuple[Feature, ...]
    dictionary: CategoryDictionary

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        return [feature.name for feature in self.features]

    @property
    def category_names(self) -> list[str]:
        """The categorical feature names, in order."""
        return [feature.name for feature in self.features if feature.categorical]

    @classmethod
    def fit(cls, rows: DataFrame, feature_names: Sequence[str]) -> "Preprocessor":
        """Fit a preprocessor on the given columns, treating strings and booleans as categorical.

        Statistics for category codes come from the dictionary, so fitting needs no join.
        """
        dtypes = dict(rows.dtypes)
        categorical_cols = [
            name for name in feature_names if dtypes[name] in CATEGORY_TYPES
        ]
        dictionary, numeric_stats = run_concurrently(
            rows.sparkSession,
            lambda: CategoryDictionary.fit(rows, categorical_cols),
            lambda: measure(
                rows, [name for name in feature_names if name not in categorical_cols]
            ),
        )
        stats = {**numeric_stats, **dictionary.vocabularies}
        features = (
            Feature(n, stats[n].mean, stats[n].deviation or 1.0, n in categorical_cols)
            for n in feature_names
        )
        return cls(tuple(features), dictionary)

    def select(self, feature_names: Sequence[str]) -> "Preprocessor":
        """Return a preprocessor for a subset of the features, in the given order."""
        by_name = {feature.name: feature for feature in self.features}
        categorical_cols = [name for name in feature_names if by_name[name].categorical]
        return Preprocessor(
            tuple(by_name[name] for name in feature_names),
            self.dictionary.select(categorical_cols),
        )

    def transform(
        self,
        rows: DataFrame,
        row_key: Sequence[str],
        missing: MissingValueStrategy = "mean",
        unseen: UnseenCategoryStrategy = "zero",
    ) -> DataFrame:
        """Add the ``features`` vector and the fallback counts ``n_absent`` and ``n_unseen``.

        Features without an input column are treated as missing. Extra columns pass through unchanged.
        """
        encoded_df, feature_exprs = self._read(rows, row_key, missing, unseen)
        first, *rest = (
            feature.scaled_sql(exprs.value)
            for feature, exprs in zip(self.features, feature_exprs)
        )
        return encoded_df.selectExpr(
            *map(quoted, rows.columns),
            f"{array([without_codegen(first), *rest])} AS features",
            f"{count_true(exprs.absent for exprs in feature_exprs)} AS n_absent",
            f"{count_true(exprs.unseen for exprs in feature_exprs)} AS n_unseen",
        )

    def count_fallbacks(
        self,
        rows: DataFrame,
        row_key: Sequence[str],
        missing: MissingValueStrategy = "zero",
    ) -> DataFrame:
        """Count total rows, missing values and unseen category values for each feature."""
        encoded_df, feature_exprs = self._read(rows, row_key, missing, "zero")
        # Most features are either always or never missing, so deduplicate the conditions and share their counts.
        conditions = dict.fromkeys(
            condition
            for exprs in feature_exprs
            for condition in (exprs.absent, exprs.unseen)
        )
        count_cols = {
            condition: f"_count_{i}" for i, condition in enumerate(conditions)
        }
        totals_df = encoded_df.selectExpr(
            "count(*) AS n_rows",
            *(f"count_if({c}) AS {name}" for c, name in count_cols.items()),
        )
        entries = (
            f"struct({pos} AS pos, {text(name)} AS feature, n_rows, "
            f"{count_cols[exprs.absent]} AS n_absent, {count_cols[exprs.unseen]} AS n_unseen)"
            for pos, (name, exprs) in enumerate(zip(self.names, feature_exprs))
        )
        return totals_df.selectExpr(f"inline({array(entries)})")

    def _read(
        self,
        rows: DataFrame,
        row_key: Sequence[str],
        missing: MissingValueStrategy,
        unseen: UnseenCategoryStrategy,
    ) -> tuple[DataFrame, list[_FeatureExpressions]]:
        encoded_df, codes = self.dictionary.codes(rows, row_key)
        input_cols = set(rows.columns)
        fill_value = {"mean": "double(NULL)", "zero": "0D"}[missing]

        def build_feature_exprs(feature: Feature) -> _FeatureExpressions:
            if feature.name not in input_cols:
                return _FeatureExpressions(fill_value, "true")
            column = quoted(feature.name)
            if not feature.categorical:
                value = finite_or_null(f"try_cast({column} AS double)")
                return _FeatureExpressions(
                    value if missing == "mean" else f"coalesce({value}, {fill_value})",
                    f"{value} IS NULL",
                )
            code = codes[feature.name]
            most_frequent_code = self.dictionary.vocabularies[
                feature.name
            ].commonest_code
            is_unseen = f"{code} = {UNKNOWN_CODE}"
            value = {
                "zero": f"greatest({code}, 0)",
                "most_frequent": f"IF({is_unseen}, {most_frequent_code}, {code})",
            }[unseen]
            if missing == "mean":
                return _FeatureExpressions(value, "false", is_unseen)
            is_missing = f"{column} IS NULL"
            return _FeatureExpressions(
                f"IF({is_missing}, 0, {value})",
                is_missing,
                f"{column} IS NOT NULL AND {is_unseen}",
            )

        return encoded_df, [build_feature_exprs(feature) for feature in self.features]

    def save(self, path: str) -> None:
        """Save the preprocessor to a new directory."""
        entries_df = self.dictionary.entries
        entries_df.write.parquet(f"{path}/dictionary")
        metadata = {
            "features": [asdict(feature) for feature in self.features],
            "vocabularies": {
                name: asdict(summary)
                for name, summary in self.dictionary.vocabularies.items()
            },
        }
        files.write_json(
            entries_df.sparkSession, f"{path}/preprocessing.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by ``save``."""
        for artifact in ("preprocessing.json", "dictionary"):
            if not files.exists(spark, f"{path}/{artifact}"):
                raise ModelError(f"The saved preprocessing in {path} lacks {artifact}")
        metadata = files.read_json(spark, f"{path}/preprocessing.json")
        vocabularies = {
            name: DictionarySummary(**summary)
            for name, summary in metadata["vocabularies"].items()
        }
        entries_df = spark.read.schema(ENTRY_SCHEMA).parquet(f"{path}/dictionary")
        features = tuple(Feature(**feature) for feature in metadata["features"])
        return cls(features, CategoryDictionary(entries_df, vocabularies))
