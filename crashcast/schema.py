"""Input table schemas and the roles of accident columns in training."""

from collections.abc import Mapping

SEED = 42
SEVERITIES = (1, 2, 3, 4)

ROAD_FLAGS = (
    "amenity",
    "bump",
    "crossing",
    "give_way",
    "junction",
    "no_exit",
    "railway",
    "roundabout",
    "station",
    "stop",
    "traffic_calming",
    "traffic_signal",
    "turning_loop",
)

ACCIDENT_COLUMNS = {
    "id": "string",
    "severity": "int",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "distance": "double",
    "description": "string",
    "number": "double",
    "street": "string",
    "side": "string",
    "city": "string",
    "country": "string",
    "state": "string",
    "zipcode": "string",
    "timezone": "string",
    "airport_code": "string",
    "weather_timestamp": "timestamp_ntz",
    "temperature": "double",
    "wind_chill": "double",
    "humidity": "double",
    "pressure": "double",
    "visibility": "double",
    "wind_direction": "string",
    "wind_speed": "double",
    "precipitation": "double",
    "weather_condition": "string",
    **dict.fromkeys(ROAD_FLAGS, "boolean"),
    "sunrise_sunset": "string",
    "civil_twilight": "string",
    "nautical_twilight": "string",
    "astronomical_twilight": "string",
}

REQUEST_FIELDS = {
    "temperature": "double",
    "humidity": "double",
    "wind_speed": "double",
    "visibility": "double",
    "precipitation": "double",
    "duration_minutes": "double",
    "city": "string",
    "state": "string",
    "weather_condition": "string",
    "side": "string",
    "roundabout": "boolean",
    "hour": "int",
    "day": "int",
    "month": "int",
    "year": "int",
    "is_weekend": "int",
    "is_night": "int",
    "datetime": "string",
    "timestamp": "string",
}

TABLES = {
    "accidents": ACCIDENT_COLUMNS,
    "accident_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "received_at": "timestamp_ntz",
        "line": "string",
    },
    "requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        **REQUEST_FIELDS,
    },
    "request_files": {
        "file_id": "bigint",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
    "saved_models": {
        "model_name": "string",
        "features": "array<struct<name:string, mean:double, scale:double, categories:array<string>>>",
        "layers": "array<struct<weights:array<array<double>>, bias:array<double>>>",
        "trees": "array<struct<severity:int, nodes:array<struct<"
        "feature:int, threshold:double, low:int, high:int, gain:double, leaf:double>>>>",
    },
    "model_scores": {
        "score_id": "bigint",
        "scored_at": "timestamp_ntz",
        "state": "string",
        "city": "string",
        "severity": "int",
        "network": "array<double>",
        "trees": "array<double>",
    },
    "weather_readings": {
        "reading_id": "bigint",
        "station_id": "bigint",
        "weather_timestamp": "timestamp_ntz",
        "temperature": "double",
        "humidity": "double",
        "wind_speed": "double",
    },
    "accident_reports": {
        "report_id": "bigint",
        "narrative": "string",
        "token_ids": "array<int>",
        "photo": "array<smallint>",
        "photo_vector": "array<double>",
        "injury": "int",
        "scene": "int",
    },
    "report_pairs": {
        "pair_id": "bigint",
        "report_a": "bigint",
        "report_b": "bigint",
        "is_match": "int",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
    "road_nodes": {"node_id": "bigint", "features": "array<double>", "delay": "double"},
    "road_links": {"src_node": "bigint", "dst_node": "bigint", "weight": "double"},
    "plan_ratings": {
        "driver_id": "bigint",
        "plan_id": "bigint",
        "rating": "double",
        "rated_at": "timestamp_ntz",
    },
}

TARGET = "severity"
# Accident columns that are never used directly as model features.
DROPPED_COLUMNS = ("id", "description", "start_time", "end_time", "weather_timestamp")
CATEGORY_TYPES = ("string", "boolean")
NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def get_column_role(name: str, data_type: str) -> str:
    """Return a column's role in training: ``target``, ``dropped``, ``category`` or ``measure``."""
    if name == TARGET:
        return "target"
    if name in DROPPED_COLUMNS:
        return "dropped"
    if data_type in CATEGORY_TYPES:
        return "category"
    return "measure" if data_type.partition("(")[0] in NUMERIC_TYPES else "dropped"


def get_columns_by_role(columns: Mapping[str, str], *roles: str) -> list[str]:
    """Return the names of the columns with any of the given roles, in schema order."""
    return [
        name
        for name, data_type in columns.items()
        if get_column_role(name, data_type) in roles
    ]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


CATEGORY_COLUMNS = get_columns_by_role(ACCIDENT_COLUMNS, "category")
MEASURE_COLUMNS = get_columns_by_role(ACCIDENT_COLUMNS, "measure")
