"""SQL fragments for expressions that are repeated over many columns.

Passing a fifty-column projection to Spark as SQL in one call is much faster than building it
operator by operator from Python.
"""

from collections.abc import Iterable

INFINITY = "double('inf')"
# Placeholder category for missing values.
MISSING_CATEGORY = "nan"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Build a double literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Build a hex-encoded string literal, so no characters need escaping."""
    return f"string(X'{value.encode().hex()}')"


def array(elements: Iterable[str]) -> str:
    """Build an array expression from the elements."""
    return f"array({', '.join(elements)})"


def without_codegen(value: str) -> str:
    """Wrap an expression to exclude its projection from whole-stage code generation.

    Fused into one method, dozens of computed columns exceed the JVM's size limit for JIT compilation and are
    always interpreted. A projection that contains a lambda is generated as many small methods instead.
    """
    return f"transform(array({value}), same -> same)[0]"


def count_true(conditions: Iterable[str]) -> str:
    """Build SQL that counts the true conditions. Conditions must not be null."""
    return f"size(array_remove({array(conditions)}, false))"


def finite_or_null(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"IF(abs({value}) < {INFINITY}, {value}, NULL)"


def nan_as_null(name: str, data_type: str) -> str:
    """Build SQL that replaces NaN with null in a column."""
    return (
        f"nanvl({quoted(name)}, NULL)"
        if data_type in ("double", "float")
        else quoted(name)
    )


def category_text(name: str, data_type: str, *, keep_null: bool = False) -> str:
    """Build SQL that converts a value to its string key in a category dictionary."""
    value = f"string({quoted(name)})"
    if data_type == "boolean":
        value = f"CASE {quoted(name)} WHEN true THEN 'True' WHEN false THEN 'False' END"
    return value if keep_null else f"coalesce({value}, '{MISSING_CATEGORY}')"
