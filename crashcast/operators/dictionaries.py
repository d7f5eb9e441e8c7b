"""Dictionary encoding of categorical values as integer codes.

Dictionaries are stored as DataFrames because the cardinality of columns such as street grows with the data. Only
a fixed-size summary per column is collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, count, expr

from crashcast.functions.sql import MISSING_CATEGORY, array, category_text, quoted, text
from crashcast.operators.joins import lookup
from crashcast.operators.ranking import with_position
from crashcast.schema import NUMERIC_TYPES
from crashcast.session import StrategyThreshold
from crashcast.workspace import materialize, create_local_dataframe

ENTRY_SCHEMA = "column_name string, category string, code bigint, n_rows bigint"
# Maximum number of categories to look up in an array literal instead of with a join.
MAX_INLINE_CATEGORIES = 32
UNKNOWN_CODE = -1
_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class DictionarySummary:
    """Summary statistics for one column's dictionary.

    Attributes:
        size_bytes: estimated in-memory size of the column's entries.
        categories: all categories in code order if there are few enough to inline, otherwise None.
        commonest_code: code of the most frequent category, with ties broken by the lowest code.
        n_rows, mean, deviation: number of rows used for fitting, and the mean and standard deviation of their codes.
    """

    size_bytes: int = 0
    categories: list[str] | None = None
    commonest_code: int = 0
    n_rows: int = 0
    mean: float | None = None
    deviation: float = 0.0


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], *id_columns: str, keep_null: bool = False
) -> DataFrame:
    """Unpivot to long format: ``id_columns``, the index ``pos`` in ``columns``, and the string value ``category``."""
    dtypes = dict(df.dtypes)
    categories_sql = array(
        category_text(name, dtypes[name], keep_null=keep_null) for name in columns
    )
    return df.selectExpr(
        *id_columns, f"posexplode({categories_sql}) AS (pos, category)"
    )


def column_name(columns: Sequence[str]) -> Column:
    """Return an expression that maps ``pos`` to its column name."""
    return expr(f"{array(map(text, columns))}[pos] AS column_name")


def build_dictionary_entries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's categories in code point order, and count the rows per category."""
    counts = (
        unpivot_categories(df, columns)
        .groupBy("pos", "category")
        .agg(count("*").alias("n_rows"))
    )
    indexed_df = with_position(counts, ["pos"], ["category"])
    return indexed_df.select(
        column_name(columns), "category", col("position").alias("code"), "n_rows"
    )


def _inline_encoding_sql(name: str, dtype: str, categories: list[str]) -> str:
    if not categories:
        return f"{UNKNOWN_CODE}L"
    if dtype == "boolean":
        codes = {value: code for code, value in enumerate(categories)}
        missing, true, false = (
            codes.get(value, UNKNOWN_CODE)
            for value in (MISSING_CATEGORY, "True", "False")
        )
        return f"IF({quoted(name)} IS NULL, {missing}L, IF({quoted(name)}, {true}L, {false}L))"
    value_sql = category_text(name, dtype)
    if dtype.partition("(")[0] in NUMERIC_TYPES and {"True", "False"} & set(categories):
        value_sql = f"CASE {quoted(name)} WHEN 1 THEN 'True' WHEN 0 THEN 'False' ELSE {value_sql} END"
    return f"(array_position({array(map(text, categories))}, {value_sql}) - 1)"


def _summarize_entries(entries: DataFrame) -> dict[str, DictionarySummary]:
    decimal_code = "CAST(code AS DECIMAL(18, 0))"
    summaries = entries.groupBy("column_name").agg(
        expr(f"sum(octet_length(category) + {_BYTES_PER_ENTRY}) AS size_bytes"),
        expr(
            f"collect_list(IF(code <= {MAX_INLINE_CATEGORIES}, struct(code, category), NULL)) AS head"
        ),
        expr("min(struct(-n_rows, code)).code AS commonest_code"),
        expr("sum(n_rows) AS n"),
        expr(f"sum({decimal_code} * n_rows) AS total"),
        expr(f"sum({decimal_code} * code * n_rows) AS squares"),
    )
    return {
        row.column_name: DictionarySummary(
            size_bytes=row.size_bytes,
            categories=(
                None
                if len(row.head) > MAX_INLINE_CATEGORIES
                else [name for _, name in sorted(row.head)]
            ),
            commonest_code=row.commonest_code,
            n_rows=row.n,
            mean=int(row.total) / row.n,
            deviation=math.sqrt(row.n * int(row.squares) - int(row.total) ** 2) / row.n,
        )
        for row in summaries.collect()
    }


@dataclass(frozen=True)
class CategoryDictionary:
    """Category-to-code mappings for multiple columns: an ``entries`` lookup table and a summary per column."""

    entries: DataFrame
    vocabularies: Mapping[str, DictionarySummary]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryDictionary":
        """Build a dictionary from the distinct values of the given columns."""
        if not columns:
            return cls.from_lists(df.sparkSession, {})
        entries = materialize(build_dictionary_entries(df, columns))
        return cls(
            entries,
            {
                **dict.fromkeys(columns, DictionarySummary(categories=[])),
                **_summarize_entries(entries),
            },
        )

    @classmethod
    def from_lists(
        cls, spark: SparkSession, categories: Mapping[str, Sequence[str]]
    ) -> "CategoryDictionary":
        """Build a dictionary from per-column category lists, using each category's index as its code."""
        entries = [
            (name, value, code, 0)
            for name, values in categories.items()
            for code, value in enumerate(values)
        ]
        vocabularies = {
            name: DictionarySummary(
                size_bytes=sum(
                    len(value.encode()) + _BYTES_PER_ENTRY for value in values
                ),
                categories=(
                    list(values) if len(values) <= MAX_INLINE_CATEGORIES else None
                ),
            )
            for name, values in categories.items()
        }
        return cls(create_local_dataframe(spark, entries, ENTRY_SCHEMA), vocabularies)

    def select(self, columns: Sequence[str]) -> "CategoryDictionary":
        """Return a dictionary restricted to the given columns."""
        entries = self.entries.filter(col("column_name").isin(list(columns)))
        return CategoryDictionary(
            entries, {name: self.vocabularies[name] for name in columns}
        )

    def _with_code(
        self, df: DataFrame, name: str, keys_df: DataFrame, row_key: Sequence[str]
    ) -> DataFrame:
        """Join one column's codes on its category strings. ``keys_df`` has the same join keys and is cheap to scan."""
        key = self._joined_name("text", name)
        code = self._joined_name("code", name)
        entries = self.entries.filter(f"column_name = {text(name)}").selectExpr(
            f"category AS {key}", f"code AS {code}"
        )
        size_bytes = self.vocabularies[name].size_bytes
        return lookup(
            df,
            entries,
            [key],
            table_bytes=size_bytes,
            row_key=row_key,
            how="left",
            key_counts_from=keys_df,
        )

    def _with_codes(
        self, df: DataFrame, columns: Sequence[str], row_key: Sequence[str]
    ) -> DataFrame:
        """Encode the distinct category combinations and join them back, so the full rows are shuffled only once."""
        join_keys = [self._joined_name("text", name) for name in columns]
        encoded_df = combinations = materialize(df.select(join_keys).distinct())
        for name in columns:
            encoded_df = self._with_code(encoded_df, name, combinations, join_keys)
        return lookup(
            df, encoded_df, join_keys, table_bytes=math.inf, row_key=row_key, how="left"
        )

    def _joined_name(self, prefix: str, name: str) -> str:
        return f"_{prefix}_{list(self.vocabularies).index(name)}"

    def codes(
        self, df: DataFrame, row_key: Sequence[str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` with any joined codes, and a SQL encoding expression for each column that has a dictionary.

        Nulls are treated as the category ``nan``, and unseen categories map to ``UNKNOWN_CODE``. Booleans may be
        given as 1 or 0. Depending on its size, a column's dictionary is inlined, broadcast or joined with salted keys.
        Batch input is shuffled once, regardless of how many dictionaries are too large to broadcast.
        """
        code_exprs = {}
        join_keys = {}
        dtypes = dict(df.dtypes)
        for name, vocabulary in self.vocabularies.items():
            if name not in dtypes:
                continue
            if vocabulary.categories is not None:
                code_exprs[name] = _inline_encoding_sql(
                    name, dtypes[name], vocabulary.categories
                )
            else:
                code_exprs[name] = (
                    f"coalesce({self._joined_name('code', name)}, {UNKNOWN_CODE})"
                )
                join_keys[name] = self._joined_name("text", name)

        joined_df = keys_df = df.withColumns(
            {
                key: expr(category_text(name, dtypes[name]))
                for name, key in join_keys.items()
            }
        )
        broadcast_threshold = StrategyThreshold.BROADCAST_BYTES.of(df.sparkSession)
        shuffle_columns = [
            name
            for name in join_keys
            if self.vocabularies[name].size_bytes > broadcast_threshold
        ]
        combined_columns = (
            shuffle_columns if len(shuffle_columns) > 1 and not df.isStreaming else []
        )
        if combined_columns:
            joined_df = self._with_codes(joined_df, combined_columns, row_key)
        for name in join_keys:
            if name not in combined_columns:
                joined_df = self._with_code(joined_df, name, keys_df, row_key)
        return joined_df.drop(*join_keys.values()), code_exprs

    def with_unseen(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add an ``unseen`` array with the ``feature`` and ``category`` of each non-null value that has no code."""
        (joined_df, code_exprs), dtypes = self.codes(df, row_key), dict(df.dtypes)
        entries_sql = array(
            f"IF({quoted(name)} IS NULL OR {code} != {UNKNOWN_CODE}, NULL, "
            f"struct({text(name)} AS feature, {category_text(name, dtypes[name])} AS category))"
            for name, code in code_exprs.items()
        )
        unseen = array_compact(
            expr(entries_sql).cast("array<struct<feature:string, category:string>>")
        )
        return joined_df.select(*map(quoted, df.columns), unseen.alias("unseen"))
