"""Column lookups against small Python mappings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def lookup_value(
    key: Column, mapping: Mapping[object, object], data_type: str
) -> Column:
    """Return the value mapped to the key, or null if there is no match."""
    case_expr = lit(None)
    for map_key, value in mapping.items():
        case_expr = when(key == map_key, value).otherwise(case_expr)
    return case_expr.cast(data_type)
