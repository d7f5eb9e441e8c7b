"""Small tables with edge-case rows and skewed keys. All malformed values and texts here are synthetic test data."""

import math
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa

from crashcast.schema import ACCIDENT_COLUMNS, MEASURE_COLUMNS, REQUEST_FIELDS, TABLES
from tests.support import Tables

NAN, INF = math.nan, math.inf

EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    "NA",
    "null",
    "B",
    "a",
    "Ｎ",
    "🚧",
    "é",
    "e\u0301",
    " padded ",
    "0042",
    "it's",
    "${x}",
    "#hash",
    'say "hi", then \\',
    '"',
    '""',
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends\n",
    "﻿mark",
    "\ttab",
]
EDGE_CASE_TIMESTAMPS = [
    "2023-05-03",
    " 2023-07-04 09:59 ",
    "12/25/2023 21:00:05",
    "01/01/2022",
    "2023-03-12T02:30:00.123456789Z",
    "2023-05-03T23:30+0530",
    "2023-05-03 15:30:00-05:00",
    "2024-02-29 06:00",
    "2023-02-29 06:00",
    "2023-05-03 24:00",
    "2023-05-03 10:60",
    "2023-05-03 10:00:60",
    "2023-05-03 10",
    "2023-05-03Z",
    "2023-05-03 10:00.5",
    "13/01/2023",
    "2023-5-3",
    "0000-01-01",
    "20230503T101010",
    "2023-05-03\n",
    "",
    "   ",
    "soon",
    "２０２３-05-03",
]
EDGE_CASE_FIELDS = {
    "id": ["", "NA", '"null"', " A-1", "a-1", "\ufeffA-1", '"A,1"'],
    "severity": ["+3", "-1", "007", "2147483648", "2.0", " 2", '"2\n"', "٣", "N/A"],
    "start_time": [
        "2023-03-12T02:30:00.999999999+01:00",
        "2023-01-01 00:00:00Z",
        "2023-02-30 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00",
        "2023-01-01",
        "2023-01-01 10:00:00.",
        "0000-01-01 00:00:00",
        "1500-01-01 00:00:00",
    ],
    "distance": [
        "1e3",
        "-.5",
        "5.",
        "+1.5E-2",
        "1d",
        "inf",
        "Infinity",
        "0x10",
        "1_0",
        ".",
        '"1,5"',
        "9" * 25,
    ],
    "description": [
        '"a ""quoted"", b"',
        '"line\r\nbreak"',
        "back\\slash\\",
        '"\\"',
        'stray"quote',
        '"open',
        '"closed"early',
        "bare\nbreak",
        " spaces ",
        '""""',
        '"' + 'long ""text"" ' * 5000 + '"',
        "no\uffffcharacter",
        "nul\x00byte",
    ],
    "amenity": ["TRUE", "fAlSe", "1", "t", "true "],
    "astronomical_twilight": ["", "Day,", '"Day"', "Day\r"],
}
EDGE_CASE_FILES = [
    "",
    " ",
    "null",
    "5",
    '"text"',
    "[]",
    "{}",
    " \n[ {} ]\t",
    '[1, null, "{}", [{}], {"hour": 3}]',
    '{"hour": 3',
    '[{"hour": 3}, {"hour"',
    '{"hour": 3} trailing',
    '{"hour": 3}{"hour": 4}',
    '{"hour": 3},{"hour": 4}',
    '[{"hour": 3}],["end"]]',
    '{"hour": 3}],["end"',
    '[{"hour": 3},]',
    "{'hour': 3}",
    '{"hour": 03}',
    '{"hour": +3}',
    '{"temperature": NaN}',
    '{"temperature": Infinity}',
    '﻿{"hour": 3}',
    '{"city": "raw\nbreak"}',
    '{"city": "\\x"}',
    '{"hour": 3, "hour": 4, "city": "a", "city": null, "day": 1, "day": "x"}',
    '{"Hour": 3, "shour": 4, "our": 5}',
    '{"h\\u006fur": 7, "nested": {"hour": 9, "a": 1, "a": 2}}',
    '{"hour": 15.0, "day": 1.5, "month": 1e1, "year": 3e9}',
    '{"hour": "15", "temperature": "68", "city": 5, "state": true, "side": {"a": 1}, "humidity": [1], "day": true}',
    '[{"roundabout": 1}, {"roundabout": 0}, {"roundabout": 2}, {"roundabout": "true"}, {"roundabout": true}]',
    '{"city": " s\\"q\\\\", "state": "", "side": "\\ud83d\\udea7 \\n", "weather_condition": "null"}',
    '{"temperature": 123456789012345678901234567890, "humidity": -0.0, "wind_speed": 1E-2, "year": -2147483648}',
    '{"timestamp": "after lunch"}',
    '{"timestamp": "2023-12-25 08:00"}',
    '{"hour": 3} // note',
    '{"hour": 3}\x00',
]


def _build_accidents(rows):
    complete_row = next(row for row in rows if None not in row.values())
    overrides = [
        *(
            {"street": text, "description": text, "weather_condition": text}
            for text in EDGE_CASE_STRINGS
        ),
        *({name: value} for name in MEASURE_COLUMNS for value in (NAN, INF, -INF)),
        *({"severity": severity} for severity in (None, 0, 5)),
        *(
            dict.fromkeys(list(ACCIDENT_COLUMNS)[-n_nulls:])
            for n_nulls in (9, 10, 11, 45)
        ),
        {"distance": 0.0},
        {"distance": -0.0},
        {"visibility": INF, "start_time": datetime(2023, 7, 4, 12)},
        {"start_time": None},
        {"end_time": None, "state": None},
        {
            "start_time": datetime(2023, 3, 12, 2, 30),
            "end_time": datetime(2023, 3, 12, 3, 30, 30, 1),
        },
        {
            "start_time": datetime(2023, 12, 31, 23, 59, 59, 999999),
            "end_time": datetime(2021, 1, 1),
        },
        *[{"severity": 3}] * 250,
        *[{"severity": 4, "distance": 3.25}] * 6,
        *[{"severity": 1, "distance": 0.125}] * 7,
    ]
    return rows + [
        {**complete_row, **override, "id": f"X-{i}"}
        for i, override in enumerate(overrides)
    ]


def _build_accident_lines(rows):
    defaults = {
        "int": "2",
        "double": "1.5",
        "boolean": "False",
        "string": "x",
        "timestamp_ntz": "2022-06-01 08:00:00",
    }

    def make_line(**fields):
        return ",".join(
            fields.get(name, defaults[data_type])
            for name, data_type in ACCIDENT_COLUMNS.items()
        )

    ids, header = count(), ",".join(ACCIDENT_COLUMNS)
    edge_cases = [
        make_line(**{"id": f"N-{next(ids)}", name: text})
        for name, texts in EDGE_CASE_FIELDS.items()
        for text in texts
    ]
    revisions = [make_line(id="A-1", distance=str(i % 3)) for i in range(40)]
    files = {
        1: [
            header,
            *edge_cases,
            "",
            header,
            make_line(severity="x", amenity="y"),
            make_line(id="", severity="x"),
            "a,b",
        ],
        2: ['\ufeff"ID",Wind_Speed(mph),Start Time,İ,\u212a', *revisions],
        3: ["ID,id,,a", *revisions],
        4: [None, make_line(id="headless")],
        5: [""],
    }
    return rows + [
        {
            "file_id": file_id,
            "line_no": line_no,
            "received_at": datetime(2024, 1, 15),
            "line": text,
        }
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines)
        if text is not None
    ]


def _build_requests(rows):
    overrides = [
        {},
        *(
            {"datetime": text, "timestamp": text, "day": 9}
            for text in EDGE_CASE_TIMESTAMPS
        ),
        *(
            {"city": text, "state": text, "roundabout": True}
            for text in EDGE_CASE_STRINGS
        ),
        *({"temperature": value, "humidity": 0.0} for value in (NAN, INF, 1e12)),
        {"hour": 24, "timestamp": "2023-05-03 15:30", "visibility": 2.0, "is_night": 7},
    ]
    empty_request = {
        "received_at": datetime(2022, 1, 1),
        **dict.fromkeys(REQUEST_FIELDS),
    }
    edge_cases = [
        {**empty_request, **override, "request_id": i}
        for i, override in enumerate(overrides)
    ]
    return (
        rows
        + edge_cases
        + [{**empty_request, "request_id": -1, "city": "Nowhere"}] * 130
    )


def _build_request_files(rows):
    return rows + [
        {"file_id": i, "received_at": datetime(2022, 1, 1), "content": content}
        for i, content in enumerate(EDGE_CASE_FILES)
    ]


def _build_model_scores(rows):
    probability_vectors = [
        None,
        [],
        [1.0],
        [0.1, 0.1, 0.1, 0.1, 0.6],
        [0.25] * 4,
        [0.0, -0.0, 0.0, 0.0],
        [0.0, 0.5, 0.5, 0.0],
        [NAN, 0.1, 0.1, 0.1],
        [None, 0.1, 0.1, 0.1],
        [1.5, 0.0, 0.0, 0.0],
        [-0.1, 0.5, 0.3, 0.3],
        [1e-300, 1.0, 1.0, 0.0],
    ]
    overrides = [
        *(
            {model: values, "severity": 1}
            for model in ("network", "trees")
            for values in probability_vectors
        ),
        *(
            {"city": city, "state": None, "severity": 4}
            for city in (None, "", "a", "A")
        ),
        {"severity": None},
        {"scored_at": datetime(2023, 1, 31, 23, 59, 59)},
        *[{}] * 80,
    ]
    return rows + [
        {**rows[0], **override, "score_id": i} for i, override in enumerate(overrides)
    ]


def _build_weather_readings(rows):
    readings_per_station = {-1: 170, -2: 23, -3: 24, -4: 25}
    series = [
        {
            "reading_id": station_id * 1000 - step,
            "station_id": station_id,
            "weather_timestamp": datetime(2023, 3, 12)
            + timedelta(minutes=10 * (step // 2)),
            "temperature": float(step),
            "humidity": 0.5,
            "wind_speed": {50: NAN, 60: INF, 70: None}.get(step, 3.0),
        }
        for station_id, n_readings in readings_per_station.items()
        for step in range(n_readings)
    ]
    return (
        rows
        + series
        + series[165:166] * 200
        + [{**series[0], "reading_id": 1, "weather_timestamp": None}]
    )


def _build_accident_reports(rows):
    valid_row = {**rows[0], "photo_vector": [0.5] * 16}
    overrides = [
        *(
            {"token_ids": tokens}
            for tokens in (
                None,
                [],
                [0, 0],
                [None, 7, 7, 9],
                [-1, -2, -3, 99999],
                [5] * 3000,
            )
        ),
        *(
            {"photo_vector": [0.5] * 15 + suffix}
            for suffix in ([], [None], [NAN], [INF], [1.0, 1.0])
        ),
        *({"photo": [9] * 143 + suffix} for suffix in ([], [None], [256], [-1], [9])),
        *(
            {"narrative": text, "injury": 7, "scene": 7}
            for text in (None, "", " \t", "Ünknown WORDS")
        ),
    ]
    return rows + [
        {**valid_row, **override, "report_id": i}
        for i, override in enumerate(overrides)
    ]


def _build_report_pairs(rows):
    pairs = [
        (0, 0),
        (0, None),
        (None, None),
        (0, 7),
        (8, 0),
        (0, -5),
        *((row["report_a"], 1) for row in rows[:60]),
    ]
    return rows + [
        {"pair_id": i, "report_a": a, "report_b": b, "is_match": i % 3}
        for i, (a, b) in enumerate(pairs)
    ]


def _build_embeddings(rows):
    invalid_vectors = ([0.5] * 63, [0.5] * 63 + [NAN], None)
    return rows + [
        {**rows[0], "vec_id": -i, "embedding": vector}
        for i, vector in enumerate(invalid_vectors, 1)
    ]


def _build_road_nodes(rows):
    vectors = (
        [1.0] * 8,
        [2.0] * 8,
        None,
        [1.0] * 7,
        [1.0] * 7 + [None],
        [1.0] * 7 + [INF],
    )
    return rows + [
        {"node_id": i, "features": vector, "delay": INF}
        for i, vector in enumerate(vectors)
    ]


def _build_road_links(rows):
    existing_node = rows[0]["src_node"]
    links = [
        *((0, row["src_node"], 0.5) for row in rows[:130]),
        *((existing_node, 0, weight) for weight in (3.0, None, NAN, INF, 0.0, -1.0)),
        *((0, dst_node, 1.0) for dst_node in (0, 2, 3, 4, 5, -9)),
    ]
    return rows + [dict(zip(TABLES["road_links"], link)) for link in links]


def _build_plan_ratings(rows):
    earlier = datetime(2021, 1, 1)
    later = datetime(2022, 1, 1)
    ratings = [
        *(
            (rater_id, 1, 4.0, earlier)
            for rater_id in (-(2**63), 2**63 - 1, 5, 5 + 2**32, *range(100, 250))
        ),
        *((7, 2**40, rating, later) for rating in (2.0, 3.0, None, NAN, 6.0)),
        (7, 2**40, 5.0, earlier),
    ]
    return rows + [dict(zip(TABLES["plan_ratings"], rating)) for rating in ratings]


_BUILDERS = {
    "accidents": _build_accidents,
    "accident_lines": _build_accident_lines,
    "requests": _build_requests,
    "request_files": _build_request_files,
    "saved_models": list,
    "model_scores": _build_model_scores,
    "weather_readings": _build_weather_readings,
    "accident_reports": _build_accident_reports,
    "report_pairs": _build_report_pairs,
    "embeddings": _build_embeddings,
    "road_nodes": _build_road_nodes,
    "road_links": _build_road_links,
    "plan_ratings": _build_plan_ratings,
}


def build(source, folder):
    """Return copies of the source tables with edge-case rows appended."""
    tables = Tables(folder)
    for name, builder in _BUILDERS.items():
        original = source.arrow(name)
        tables.add(
            name,
            pa.Table.from_pylist(builder(original.to_pylist()), original.schema),
            n_files=3,
        )
    return tables
