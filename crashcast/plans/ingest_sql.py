"""DuckDB reference queries for the ingest jobs."""

from crashcast.functions.csv_fields import NULL_TOKENS
from crashcast.plans.shared_sql import ACCIDENT_SELECT_LIST, each
from crashcast.schema import ACCIDENT_COLUMNS, MEASURE_COLUMNS

_NULL_TOKEN_LITERALS = each("'@'", NULL_TOKENS)
_COLUMN_NAME_LIST = f"""[{each("'@'", ACCIDENT_COLUMNS)}]"""
_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"(\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)((\.\d{1,6})\d*)?(Z|[+-]\d{2}(:?\d{2})?)?"
_CAST_TEMPLATES = {
    "string": "f[@]",
    "int": f"CASE WHEN regexp_full_match(f[@], '{_INTEGER_PATTERN}') THEN try_cast(f[@] AS INT) END",
    "double": f"CASE WHEN regexp_full_match(f[@], '{_DECIMAL_PATTERN}') THEN try_cast(f[@] AS DOUBLE) END",
    "boolean": "CASE lower(f[@]) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "timestamp_ntz": rf"""CASE WHEN regexp_full_match(f[@], '{_TIMESTAMP_PATTERN}') AND f[@] >= '0001'
                               THEN try_cast(regexp_replace(f[@], '{_TIMESTAMP_PATTERN}', '\1\4') AS TIMESTAMP) END""",
}
_TYPED_COLUMNS = ", ".join(
    f'{each(_CAST_TEMPLATES[data_type], [i])} AS "{name}"'
    for i, (name, data_type) in enumerate(ACCIDENT_COLUMNS.items(), 1)
)
_CAST_FAILURE_CASES = " ".join(
    f'WHEN f[{i}] IS NOT NULL AND "{name}" IS NULL THEN {i}'
    for i, name in enumerate(ACCIDENT_COLUMNS, 1)
)

_SPLIT_LINES = f"""
    SELECT *, CASE WHEN regexp_full_match(line || ',', '({_FIELD_PATTERN},){{46}}') THEN [
                  CASE WHEN t NOT IN ({_NULL_TOKEN_LITERALS}) THEN t END
                  FOR t IN [
                      CASE WHEN r LIKE '"%' THEN replace(r[2:-2], '""', '"') ELSE r END
                      FOR r IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)]] END AS f
    FROM accident_lines"""
_VALIDATED_LINES = f"""
    SELECT *, CASE {_CAST_FAILURE_CASES} END AS misfit FROM (SELECT *, {_TYPED_COLUMNS} FROM ({_SPLIT_LINES}) WHERE line_no > 0)"""
_VALID_LINES = (
    f"SELECT * FROM ({_VALIDATED_LINES}) WHERE id IS NOT NULL AND misfit IS NULL"
)

HEADER_NAMES = """
    WITH names AS (
        SELECT file_id, (generate_subscripts(parts, 1) - 1)::INT AS pos, unnest(parts) AS raw_name
        FROM (SELECT file_id, string_split(line, ',') AS parts FROM accident_lines WHERE line_no = 0)),
    cleaned AS (SELECT *, lower(regexp_replace(raw_name, '[^A-Za-z0-9_]', '', 'g')) AS clean_name FROM names)
    SELECT *, clean_name <> '' AND count(*) OVER (PARTITION BY file_id, clean_name) = 1 AS usable FROM cleaned"""

TYPED_RECORDS = f"SELECT file_id, line_no, {ACCIDENT_SELECT_LIST} FROM ({_VALID_LINES})"

LATEST_RECORDS = f"""
    SELECT {ACCIDENT_SELECT_LIST}, file_id, line_no FROM ({_VALID_LINES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1"""

REJECTED_LINES = f"""
    SELECT file_id, line_no,
           CASE WHEN f IS NULL THEN 'field_count' WHEN id IS NULL THEN 'no_id' ELSE 'bad_value' END AS reason,
           CASE WHEN id IS NOT NULL THEN {_COLUMN_NAME_LIST}[misfit] END AS bad_column,
           CASE WHEN id IS NOT NULL THEN f[misfit] END AS bad_text, line
    FROM ({_VALIDATED_LINES}) WHERE id IS NULL OR misfit IS NOT NULL"""

INFERRED_TYPES = f"""
    WITH fields AS (
        SELECT generate_subscripts(f, 1) - 1 AS pos, unnest(f) AS t FROM ({_SPLIT_LINES})
        WHERE line NOT IN (SELECT line FROM accident_lines WHERE line_no = 0)),
    kinds AS (
        SELECT pos, CASE
            WHEN t IS NULL THEN 'missing'
            WHEN regexp_full_match(t, '{_INTEGER_PATTERN}') AND try_cast(t AS BIGINT) IS NOT NULL THEN 'integers'
            WHEN regexp_full_match(t, '{_DECIMAL_PATTERN}') THEN 'decimals'
            WHEN lower(t) IN ('true', 'false') THEN 'booleans'
            ELSE 'others' END AS kind
        FROM fields)
    SELECT pos::INT AS pos, {_COLUMN_NAME_LIST}[pos + 1] AS column_name,
           {each("count(*) FILTER (kind = '@') AS n_@", ("missing", "integers", "decimals", "booleans", "others"))},
           CASE WHEN count(*) FILTER (kind <> 'missing') = 0 THEN 'double'
                WHEN bool_and(kind IN ('missing', 'integers')) THEN 'bigint'
                WHEN bool_and(kind IN ('missing', 'integers', 'decimals')) THEN 'double'
                WHEN bool_and(kind IN ('missing', 'booleans')) THEN 'boolean'
                ELSE 'string' END AS inferred_type
    FROM range(46) AS positions(pos) LEFT JOIN kinds USING (pos) GROUP BY pos"""

MERGED_ACCIDENTS = f"""
    WITH changes AS ({LATEST_RECORDS})
    SELECT {ACCIDENT_SELECT_LIST}, 'kept' AS outcome FROM accidents WHERE id NOT IN (SELECT id FROM changes)
    UNION ALL
    SELECT {ACCIDENT_SELECT_LIST}, CASE WHEN id IN (SELECT id FROM accidents) THEN 'replaced' ELSE 'inserted' END
    FROM changes"""

_STRING_COLUMNS = [
    name for name, data_type in ACCIDENT_COLUMNS.items() if data_type == "string"
]
CACHED_ACCIDENTS = f"""
    SELECT * REPLACE (
               {each('CASE WHEN NOT isnan("@") THEN "@" END AS "@"', MEASURE_COLUMNS)},
               {each(f'CASE WHEN "@" NOT IN ({_NULL_TOKEN_LITERALS}) THEN "@" END AS "@"', _STRING_COLUMNS)}),
           'copy' AS origin
    FROM accidents"""
