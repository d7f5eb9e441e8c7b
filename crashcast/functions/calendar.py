"""Calendar features. Timestamps are wall-clock times: time zones and daylight saving time are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, regexp_replace, trim

from crashcast.functions.sql import quoted

# Month and day of New Year's Day, Independence Day and Christmas.
HOLIDAYS = ((1, 1), (7, 4), (12, 25))

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"
_ISO_TIME = rf"^({_DATE}[ T]\d\d:\d\d:\d\d(?:\.\d+)?){_ZONE}\z"
_LOOSE_TIME = rf"^({_DATE}(?:\z|[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)){_ZONE}\z"
_ANY_ISO_TIME = rf"^((?!0000)\d{{4}}-\d\d\z|{_DATE}(?:\z|[ T]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)){_ZONE}\z"
_MONTH_FIRST_DATE = r"^(\d\d)/(\d\d)/(\d{4})"


def calendar_features(
    time_col: str, holidays: Sequence[tuple[int, int]] = HOLIDAYS
) -> dict[str, Column]:
    """Return date parts and calendar flags for a timestamp column, keyed by feature name.

    ``day`` is the weekday, with Monday as 0, and ``season`` ranges from 1 (winter) to 4 (autumn). For a null
    timestamp, the date parts are null, the flags are 0 and the season is 4.
    """
    time_col = quoted(time_col)
    hour = f"hour({time_col})"
    weekday = f"weekday({time_col})"
    month = f"month({time_col})"
    holiday_condition = " OR ".join(
        f"{month} = {m:d} AND dayofmonth({time_col}) = {d:d}" for m, d in holidays
    )
    features = {
        "hour": hour,
        "day": weekday,
        "month": month,
        "year": f"year({time_col})",
        "is_weekend": f"IF({weekday} >= 5, 1, 0)",
        "is_night": f"IF({hour} NOT BETWEEN 6 AND 20, 1, 0)",
        "is_rush_hour": f"IF({hour} IN (7, 8, 9, 16, 17, 18), 1, 0)",
        "season": f"coalesce(int({month} % 12 DIV 3) + 1, 4)",
        "is_holiday": f"IF({holiday_condition or 'false'}, 1, 0)",
    }
    return {name: F.expr(expr) for name, expr in features.items()}


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the signed, fractional number of minutes between two timestamp columns."""
    return F.expr(
        f"double(CAST({quoted(end_col)} - {quoted(start_col)} AS DECIMAL(18, 6))) / 60"
    )


def iso_time_sql(expr: str, *, any_precision: bool = False) -> str:
    """Build SQL that parses an ISO 8601 timestamp, ignoring its time zone. Invalid input yields null.

    Seconds are required unless ``any_precision`` is set, which also accepts month, day, hour or minute precision.
    """
    return f"try_cast(regexp_extract({expr}, r'{_ANY_ISO_TIME if any_precision else _ISO_TIME}', 1) AS timestamp_ntz)"


def parse_loose_time(text: Column) -> Column:
    """Parse a user-supplied timestamp: an ISO or MM/DD/YYYY date with an optional time of day."""
    iso_text = regexp_replace(trim(text), _MONTH_FIRST_DATE, "$3-$1-$2")
    return regexp_extract(iso_text, _LOOSE_TIME, 1).try_cast("timestamp_ntz")
