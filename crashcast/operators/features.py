"""Row-level feature engineering for accidents and requests, and the basic and robust feature sets."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from crashcast.functions.calendar import (
    calendar_features,
    minutes_between,
    parse_loose_time,
)
from crashcast.functions.sql import finite_or_null
from crashcast.operators.cleaning import (
    MIN_NON_NULL_FRACTION,
    labelled,
    min_non_null_count,
    drop_sparse_rows,
)
from crashcast.schema import ACCIDENT_COLUMNS, REQUEST_FIELDS, get_columns_by_role

REQUIRED_COLUMNS = ("severity", "start_time", "end_time")
REQUEST_TIME_FIELDS = ("hour", "day", "month", "year", "is_weekend", "is_night")
TIME_FEATURES = (
    *REQUEST_TIME_FIELDS,
    "is_rush_hour",
    "duration_minutes",
    "season",
    "is_holiday",
)
# Maps each weather interaction feature to the two columns multiplied to compute it.
INTERACTIONS = {
    "temp_humidity": ("temperature", "humidity"),
    "visibility_night": ("visibility", "is_night"),
    "wind_precip": ("wind_speed", "precipitation"),
}


def with_interactions(df: DataFrame) -> DataFrame:
    """Add interactions whose inputs exist. Null or non-finite products fall back to the existing value or null."""
    columns = set(df.columns)
    products = {
        name: expr(
            f"coalesce({finite_or_null(f'double({left}) * {right}')}, {name if name in columns else 'NULL'})"
        )
        for name, (left, right) in INTERACTIONS.items()
        if {left, right} <= columns
    }
    return df.withColumns(products)


def with_derived_features(accidents: DataFrame) -> DataFrame:
    """Add all time and interaction features to accidents. Unused features are pruned and never computed."""
    duration = {"duration_minutes": minutes_between("start_time", "end_time")}
    return with_interactions(
        accidents.withColumns({**calendar_features("start_time"), **duration})
    )


def with_request_fields(requests: DataFrame) -> DataFrame:
    """Add any missing request fields as typed null columns."""
    missing = {
        name: dtype
        for name, dtype in REQUEST_FIELDS.items()
        if name not in requests.columns
    }
    return requests.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )


@dataclass(frozen=True)
class FeatureSet:
    """Defines how a model family extracts features from accidents and requests.

    Attributes:
        name: name of the model family and of its deployed model.
        derived: derived features appended after the source columns.
        round_up: whether the minimum non-null count for a training row is rounded up or down.
        time_text: SQL expression for a request's timestamp string; evaluates to null if none should be parsed.
        rejects_unreadable_time: whether to reject requests whose timestamp cannot be parsed.
    """

    name: str
    derived: tuple[str, ...]
    round_up: bool
    time_text: str
    rejects_unreadable_time: bool

    def min_present(
        self,
        n_columns: int = len(ACCIDENT_COLUMNS),
        fraction: Fraction = MIN_NON_NULL_FRACTION,
    ) -> int:
        """Return the minimum number of non-null values required in a training row."""
        return min_non_null_count(n_columns, round_up=self.round_up, share=fraction)

    def training_rows(
        self,
        accidents: DataFrame,
        passthrough_columns: tuple[str, ...] = (),
        *,
        presence_share: Fraction = MIN_NON_NULL_FRACTION,
        any_label: bool = False,
    ) -> tuple[DataFrame, list[str]]:
        """Return labelled, sufficiently complete accidents with their raw features, and the ordered feature names.

        ``passthrough_columns`` are metadata columns that are retained but not treated as accident data. If
        ``any_label`` is set, any non-null severity is a valid label.
        """
        if missing := [
            name for name in REQUIRED_COLUMNS if name not in accidents.columns
        ]:
            raise ValueError(f"Training needs the columns {', '.join(missing)}")
        source_df = accidents.drop(*passthrough_columns)
        labelled_df = (
            accidents.filter("severity IS NOT NULL")
            if any_label
            else labelled(accidents)
        )
        valid_df = drop_sparse_rows(
            labelled_df,
            self.min_present(len(source_df.columns), presence_share),
            source_df.columns,
        )
        features_df = with_derived_features(valid_df)
        base_features = get_columns_by_role(
            dict(source_df.dtypes), "category", "measure"
        )
        names = list(
            dict.fromkeys(
                name
                for name in (*base_features, *self.derived)
                if name in features_df.columns
            )
        )
        return features_df.select(*passthrough_columns, "id", "severity", *names), names

    def with_request_time(self, requests: DataFrame) -> DataFrame:
        """Resolve the request time fields and add ``time_source``: ``text``, ``given`` or ``unreadable``.

        If the timestamp can be parsed, all calendar features in this set are derived from it. Otherwise
        caller-supplied values are kept, and features that were not supplied are null.
        """
        raw_time = expr(self.time_text)
        is_parsed = isnotnull("_time")
        time_features = {
            name: when(is_parsed, value).otherwise(
                col(name) if name in requests.columns else None
            )
            for name, value in calendar_features("_time").items()
            if name in self.derived
        }
        time_source = (
            when(is_parsed, "text")
            .when(raw_time.isNull(), "given")
            .otherwise("unreadable")
        )
        parsed_df = requests.withColumn("_time", parse_loose_time(raw_time))
        return parsed_df.withColumns(
            {**time_features, "time_source": time_source}
        ).drop("_time")

    def accepted_requests(self, requests: DataFrame) -> DataFrame:
        """Return valid requests with their derived features. Missing request fields are set to null."""
        requests = with_request_fields(requests).filter(~self._is_refused())
        features_df = with_interactions(self.with_request_time(requests))
        return features_df.drop(*(INTERACTIONS.keys() - self.derived))

    def refused_requests(self, requests: DataFrame) -> DataFrame:
        """Return the requests rejected because their timestamp cannot be parsed."""
        return requests.filter(self._is_refused())

    def _is_refused(self) -> Column:
        raw_time = expr(self.time_text)
        return (
            lit(self.rejects_unreadable_time)
            & raw_time.isNotNull()
            & parse_loose_time(raw_time).isNull()
        )


BASIC = FeatureSet(
    name="basic",
    derived=(*REQUEST_TIME_FIELDS, "duration_minutes"),
    round_up=True,
    time_text="`datetime`",
    rejects_unreadable_time=True,
)
ROBUST = FeatureSet(
    name="robust",
    derived=(*TIME_FEATURES, *INTERACTIONS),
    round_up=False,
    time_text="IF(`hour` IS NULL, `timestamp`, NULL)",
    rejects_unreadable_time=False,
)
FEATURE_SETS = {feature_set.name: feature_set for feature_set in (BASIC, ROBUST)}
