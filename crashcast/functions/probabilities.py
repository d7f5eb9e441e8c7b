"""Convert class probability arrays into predictions, losses and human-readable results."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    greatest,
    lit,
    log,
    map_from_arrays,
    transform,
)

from crashcast.functions.literals import lookup_value
from crashcast.functions.sql import number, quoted
from crashcast.functions.vectors import array_from_template
from crashcast.schema import SEVERITIES

# Human-readable description of each severity level.
SEVERITY_DESCRIPTIONS = {
    1: "Minor - Little or no physical damage, no injuries",
    2: "Moderate - Moderate damage, possible minor injuries",
    3: "Serious - Significant damage, possible serious injuries",
    4: "Severe - Major damage, high likelihood of severe injuries or fatalities",
}
# Ensemble weights for the network and the tree model.
BLEND_WEIGHTS = (0.6, 0.4)
# Probabilities are clipped to this minimum before taking the log.
PROBABILITY_FLOOR = 1e-7


def is_probability_array(col_name: str) -> Column:
    """Check whether an array is non-empty and every element is in [0, 1]."""
    return expr(
        f"size({quoted(col_name)}) > 0 AND forall({quoted(col_name)}, p -> p BETWEEN 0 AND 1)"
    )


def is_severity_probability_array(col_name: str) -> Column:
    """Check whether an array has exactly one value in [0, 1] per severity level."""
    range_checks = " AND ".join(
        f"get({quoted(col_name)}, {i}) BETWEEN 0 AND 1" for i in range(len(SEVERITIES))
    )
    return expr(f"size({quoted(col_name)}) = {len(SEVERITIES)} AND {range_checks}")


def argmax_level(probabilities: str | Column) -> Column:
    """Return the 1-based index of the highest probability, taking the first on ties."""
    return array_position(probabilities, array_max(probabilities)).cast("int")


def level_to_class(level: Column, classes: Sequence[int]) -> Column:
    """Return the label at a 1-based index in a model's sorted classes."""
    return (
        level if tuple(classes) == SEVERITIES else element_at(lit(list(classes)), level)
    )


def class_to_level(label: Column, classes: Sequence[int]) -> Column:
    """Return the 1-based index of a label in a model's sorted classes."""
    return (
        label
        if tuple(classes) == SEVERITIES
        else array_position(lit(list(classes)), label).cast("int")
    )


def prediction_columns(probabilities: str) -> list[Column]:
    """Return the ``severity_level`` and ``confidence`` columns."""
    return [
        argmax_level(probabilities).alias("severity_level"),
        array_max(probabilities).alias("confidence"),
    ]


def per_severity_columns(array_col: str, prefix: str = "p") -> list[Column]:
    """Expand an array into one column per severity level, ``p1`` to ``p4`` by default."""
    return [
        expr(f"{quoted(array_col)}[{level - 1}] AS {prefix}{level}")
        for level in SEVERITIES
    ]


def describe_level(level: Column) -> Column:
    """Return the description of a severity level, or ``Unknown``."""
    return coalesce(
        lookup_value(level, SEVERITY_DESCRIPTIONS, "string"), lit("Unknown")
    )


def probability_map(probabilities: str, classes: Sequence[int] = SEVERITIES) -> Column:
    """Return the probabilities as a map keyed by ``Level 1``, ``Level 2`` and so on."""
    keys = transform(
        probabilities,
        lambda _, i: concat(lit("Level "), level_to_class(i + 1, classes)),
    )
    return map_from_arrays(keys, probabilities)


def result_columns(
    probabilities: str, classes: Sequence[int] = SEVERITIES
) -> list[Column]:
    """Return human-readable prediction columns. Descriptions apply only to the standard severity classes."""
    level = argmax_level(probabilities)
    description = (
        describe_level(level) if tuple(classes) == SEVERITIES else lit("Unknown")
    )
    return [
        level_to_class(level, classes).alias("severity_level"),
        description.alias("severity_description"),
        array_max(probabilities).alias("confidence"),
        probability_map(probabilities, classes).alias("all_probabilities"),
    ]


def blend_probabilities(
    weights: tuple[float, float] = BLEND_WEIGHTS, n_classes: int = len(SEVERITIES)
) -> Column:
    """Return the weighted sum of the ``network`` and ``trees`` probability columns."""
    network_weight, trees_weight = map(number, weights)
    return array_from_template(
        f"{network_weight} * network[{{i}}] + {trees_weight} * trees[{{i}}]", n_classes
    )


def model_contribution(model_col: str, blended_col: str) -> Column:
    """Return one model's unweighted probability for the level predicted by the ensemble."""
    return element_at(model_col, argmax_level(blended_col))


def cross_entropy(probabilities: str, level_col: str) -> Column:
    """Return the negative log probability of the true level."""
    return -log(
        greatest(element_at(probabilities, col(level_col)), lit(PROBABILITY_FLOOR))
    )


def one_hot(label_col: str, n_classes: int) -> Column:
    """One-hot encode a 0-based label."""
    return array_from_template(f"int({quoted(label_col)} = {{i}})", n_classes)
