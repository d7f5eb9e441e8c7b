"""Strict JSON parsing with ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value, and with a string schema it cannot
distinguish the number ``5`` from the string ``"5"``. Two preprocessing steps fix this. Every string,
including object keys, is prefixed with a marker, so the first character of an extracted value identifies
its type. An end marker is also appended to the document, which the parser reaches only if the preceding
input is a single valid value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from crashcast.functions.sql import quoted

_STRING_MARKER = "s"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_END_MARKER = "end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def top_level_elements(json_col: str) -> Column:
    """Parse a JSON array or single object into an array of marked strings. Return null for any other input."""
    marked_json = regexp_replace(json_col, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    is_single_object = col(json_col).rlike(r"^\s*+\{")
    json_array = when(
        is_single_object, concat(lit("["), marked_json, lit("]"))
    ).otherwise(marked_json)
    document = concat(lit("["), json_array, lit(f',["{_END_MARKER}"]]'))

    def extract_if_valid(parsed: Column) -> Column:
        is_complete = (size(parsed) == 2) & (get(get(parsed, 1), 0) == _END_MARKER)
        return when(
            is_complete & (~is_single_object | (size(get(parsed, 0)) == 1)),
            get(parsed, 0),
        )

    # Bind the parsed document to a lambda variable so it is parsed only once.
    return transform(
        array(from_json(document, "array<array<string>>", _STRICT_JSON_OPTIONS)),
        extract_if_valid,
    )[0]


def is_object(element_col: str) -> Column:
    """Check whether a marked element is a JSON object."""
    return coalesce(col(element_col).startswith("{"), lit(False))


def members(element_col: str, names: Iterable[str]) -> Column:
    """Parse the named fields of a marked object into a struct. For duplicate keys, the last value is used."""
    return from_json(
        element_col,
        ", ".join(f"{quoted(_STRING_MARKER + name)} string" for name in names),
        _STRICT_JSON_OPTIONS,
    )


def member_value(struct_col: str, name: str, data_type: str) -> Column:
    """Extract a field of a ``members`` struct as ``data_type``, or null if it is missing or has the wrong type."""
    raw_value = f"{quoted(struct_col)}.{quoted(_STRING_MARKER + name)}"
    numeric_value = f"try_cast({raw_value} AS double)"
    exprs_by_type = {
        "string": f"IF(startswith({raw_value}, '{_STRING_MARKER}'), substring({raw_value}, 2), NULL)",
        "double": numeric_value,
        "int": f"IF({numeric_value} = rint({numeric_value}), try_cast({numeric_value} AS int), NULL)",
        "boolean": f"CASE WHEN {raw_value} = 'true' OR {numeric_value} = 1 THEN true "
        f"WHEN {raw_value} = 'false' OR {numeric_value} = 0 THEN false END",
    }
    return expr(exprs_by_type[data_type])
