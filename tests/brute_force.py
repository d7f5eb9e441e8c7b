"""Naive, row-by-row reference implementations used to check the library's results."""

import json
import math
from itertools import product

import numpy as np

from crashcast.schema import REQUEST_FIELDS


def softmax(scores):
    exponentials = np.exp(scores - scores.max(-1, keepdims=True))
    return exponentials / exponentials.sum(-1, keepdims=True)


def network_probabilities(model, inputs):
    values = np.asarray(inputs, float)
    for depth, layer in enumerate(model["layers"]):
        values = (np.maximum(values, 0) if depth else values) @ np.array(
            layer["weights"]
        ) + layer["bias"]
    return softmax(values)


def tree_probabilities(model, inputs):
    scores = np.zeros((len(inputs), 4))
    for row_index, row in enumerate(np.asarray(inputs).tolist()):
        for tree in model["trees"]:
            node = tree["nodes"][0]
            while node["leaf"] is None:
                node = tree["nodes"][
                    (
                        node["low"]
                        if row[node["feature"]] < node["threshold"]
                        else node["high"]
                    )
                ]
            scores[row_index, tree["severity"] - 1] += node["leaf"]
    return softmax(scores)


def ensemble_probabilities(model, inputs):
    return 0.6 * network_probabilities(model, inputs) + 0.4 * tree_probabilities(
        model, inputs
    )


def build_accident_inputs(model, accident):
    """Build a deployed model's input vector. The accident must already include its derived features."""
    inputs = []
    for feature in model["features"]:
        value = accident[feature["name"]]
        if feature["categories"] is not None:
            category = "nan" if value is None else str(value)
            value = (
                feature["categories"].index(category)
                if category in feature["categories"]
                else 0
            )
        elif value is None or not math.isfinite(value):
            value = feature["mean"]
        inputs.append((value - feature["mean"]) / feature["scale"])
    return inputs


def exact_shapley_values(predict, row, background):
    """Compute exact Shapley values as the weighted mean of each feature's marginal contributions."""
    n_features = len(row)
    masks = np.array(list(product([False, True], repeat=n_features)))
    coalition_values = np.mean(
        [predict(np.where(masks, row, baseline)) for baseline in background], axis=0
    )
    values = []
    for feature in range(n_features):
        weights = [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in masks[~masks[:, feature]].sum(1)
        ]
        values.append(
            np.array(weights)
            @ (
                coalition_values[masks[:, feature]]
                - coalition_values[~masks[:, feature]]
            )
        )
    return np.array(values)


def parse_json_elements(content):
    """Parse a request file into a list of JSON elements, or return None if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(content, parse_constant=reject_constant)
    except ValueError:
        return None
    return {dict: [value], list: value}.get(type(value))


def _parse_request_field(value, data_type):
    is_number = type(value) in (int, float)
    if data_type == "string":
        return value if isinstance(value, str) else None
    if data_type == "double":
        return float(value) if is_number else None
    if data_type == "int":
        return (
            int(value)
            if is_number and -(2**31) <= value < 2**31 and value == int(value)
            else None
        )
    return (
        bool(value) if type(value) is bool or (is_number and value in (0, 1)) else None
    )


def extract_file_requests(files):
    return [
        {
            "file_id": file["file_id"],
            "pos": pos,
            **{
                name: _parse_request_field(element.get(name), data_type)
                for name, data_type in REQUEST_FIELDS.items()
            },
        }
        for file in files
        for pos, element in enumerate(parse_json_elements(file["content"]) or [])
        if isinstance(element, dict)
    ]
