"""Test data builders. All airlines, airports and malformed values are synthetic."""

import datetime
import itertools
import json
import math
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gatelag.schema import CAUSE_COLUMNS, SOURCE_COLUMNS

_DEFAULT_RECORD = {
    **dict.fromkeys(SOURCE_COLUMNS),
    "fl_date": "2021-03-04",
    "airline": "Alder Air",
    "airline_dot": "Alder Air: A1",
    "airline_code": "A1",
    "dot_code": "70001",
    "fl_number": "12",
    "origin": "AAA",
    "origin_city": "Ashby, XA",
    "dest": "BBB",
    "dest_city": "Brook, XB",
    "crs_dep_time": "900",
    "dep_time": "905.0",
    "dep_delay": "5.0",
    "taxi_out": "10.0",
    "wheels_off": "915.0",
    "wheels_on": "1050.0",
    "taxi_in": "5.0",
    "crs_arr_time": "1100",
    "arr_time": "1055.0",
    "arr_delay": "-5.0",
    "cancelled": "0.0",
    "diverted": "0.0",
    "crs_elapsed_time": "120.0",
    "elapsed_time": "110.0",
    "air_time": "95.0",
    "distance": "700.0",
}

_RAW_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "loaded_at": pa.timestamp("us"),
        **dict.fromkeys(SOURCE_COLUMNS, pa.string()),
    }
)

_EDGE_CASE_STRINGS = (
    *(
        None,
        "",
        " ",
        "NA",
        " NA ",
        "None",
        " None",
        "none",
        "UNKNOWN",
        "Unknown",
        " #N/A",
    ),
    *("15d", "1f", "0x1p3", "inf", "Infinity", "1e999", "1,204", ".", "\x0112", "١٢"),
    *("7.", ".5", "+3", "-0", "-0.4", "1e2", "1E+2", "\t12\xa0", "\u2003-3\u3000"),
    *(
        "1.9",
        "2",
        "2400",
        "2400.5",
        "2401",
        "2359.5",
        "59.5",
        "100.5",
        "101.5",
        "1275",
        "1e15",
    ),
    *(
        "2020-02-30",
        "2020-2-3",
        "2020-01-08 10:00",
        "1582-10-10",
        "20200101",
        " 2021-01-03 ",
    ),
    *(
        "o'hare/FORT worth, tx",
        "a,b,c",
        ",",
        " , ",
        "élan-ÉTOILE ,qc",
        "3rd st,\tny",
        "McAby, NA",
    ),
    *('it\'s a \\ ${x} `y` "z"', "long " * 2_000),
)


def record(record_id: int, loaded: str = "2021-03-05", **overrides: str | None) -> dict:
    """Build a raw flight record from default values and the given overrides."""
    lineage = {
        "record_id": record_id,
        "loaded_at": datetime.datetime.fromisoformat(loaded),
    }
    return lineage | _DEFAULT_RECORD | overrides


def make_raw_table(records: Iterable[dict]) -> pa.Table:
    """Convert records to an Arrow table with the raw ingestion schema."""
    return pa.Table.from_pylist(list(records), _RAW_SCHEMA)


def make_raw_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a DataFrame with one raw record per dict of overrides, with IDs starting at 0."""
    return spark.createDataFrame(
        make_raw_table(record(i, **fields) for i, fields in enumerate(overrides))
    )


def flight(flight_id: int, **overrides: object) -> dict:
    """Build a cleaned flight record from default values and the given overrides."""
    return {
        "flight_id": flight_id,
        "fl_date": datetime.date(2021, 3, 4),
        "airline": "Alder Air",
        "airline_code": "A1",
        "origin": "AAA",
        "dest": "BBB",
        "origin_state": "XA",
        "dest_state": "XB",
        "crs_dep_time_min": 540,
        "crs_arr_time_min": 660,
        "crs_elapsed_time": 120.0,
        "distance": 700.0,
        "sched_block_mins": 120.0,
        "cancelled": 0,
        "diverted": 0,
        "dep_delay": 5.0,
        "arr_delay": -5.0,
        **dict.fromkeys(CAUSE_COLUMNS, 0.0),
    } | overrides


def history(num_flights: int) -> pa.Table:
    """Generate flights whose delay grows with departure time.

    The data includes nulls, a rare airline and constant state columns.
    """
    rng = random.Random(1)
    flights = []
    for flight_id in range(num_flights):
        departure_minute = rng.randrange(1440)
        flight_date = datetime.date(2020, 1, 1) + datetime.timedelta(rng.randrange(900))
        flights.append(
            flight(
                flight_id,
                fl_date=flight_date if flight_id % 50 else None,
                airline=rng.choices(
                    ["Alder Air", "Birch", "it's ${odd}\\"], [60, 39, 1]
                )[0],
                airline_code=rng.choice(["A1", "b2", "", None]),
                origin=rng.choice(["AAA", "AAA", "CCC", "DDD", "Éee"]),
                dest=rng.choice(["AAA", "BBB", "CCC"]),
                crs_dep_time_min=departure_minute,
                crs_arr_time_min=rng.randrange(1440),
                distance=rng.uniform(100, 2500),
                dep_delay=rng.gauss(departure_minute / 12 - 55, 20),
            )
        )
    return pa.Table.from_pylist(flights)


def write(table: pa.Table, path: Path) -> str:
    """Write a table to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows keyed by table name. Their IDs are negative."""
    return {
        "flights_raw": make_edge_case_records(),
        "flights_extract": _make_edge_case_extract(),
        "flight_lines": _make_edge_case_lines(),
        "flight_history": _make_edge_case_flights(),
        "upcoming_flights": [
            *_make_edge_case_flights(),
            flight(-1_000, airline="New", origin="BBB"),
        ],
        "scored_flights": _make_edge_case_predictions(),
        "training_reports": _make_edge_case_reports(),
        "feature_scores": _make_edge_case_scores(),
    }


def make_edge_case_records() -> list[dict]:
    """Build edge-case raw records.

    Covers every edge-case string in every column, every combination of status flags
    and time edge cases (such as equal departure and arrival times), and restated records.
    """
    overrides = [
        {column: text} for column in SOURCE_COLUMNS for text in _EDGE_CASE_STRINGS
    ]
    flags = ("0", "1", "2", "-1", None)
    time_cases = (
        {"delay_due_nas": "4"},
        {"crs_dep_time": "2400", "crs_arr_time": "0", "arr_time": "905"},
        {"arr_time": "905"},
        {"arr_time": "905", "fl_date": None},
        {
            "crs_dep_time": "2300",
            "crs_arr_time": "30",
            "dep_time": "15",
            "arr_time": "10",
        },
    )
    for cancelled, diverted, times in itertools.product(flags, flags, time_cases):
        overrides.append(
            times | dict(cancelled=cancelled, diverted=diverted, cancellation_code="B")
        )
    load_times = itertools.cycle(
        ("2021-04-03 23:59", "2021-04-04", "2022-12-31 23:59", "2023-01-01")
    )
    return [
        record(-i, next(load_times), **fields) for i, fields in enumerate(overrides, 1)
    ]


def _make_edge_case_extract() -> list[dict]:
    overrides = [
        {"dep_delay": math.nan, "taxi_out": math.inf, "dep_time": -math.inf},
        {"cancelled": None, "diverted": None, "cancellation_code": "Not Cancelled"},
        {
            "origin_city_name": " ashby, xa",
            "origin_state": "xa ",
            "dest_city_name": "None",
        },
        {"crs_dep_time": 2400.0, "crs_arr_time": 0.4},
        {"dep_delay": 1e-7, "arr_delay": 1.5e10},
    ]
    return [flight(0, record_id=-i, **fields) for i, fields in enumerate(overrides, 1)]


def _make_edge_case_lines() -> list[dict]:
    files = {
        "blank.csv": [None, " \t"],
        "broken header.csv": ['fl_date,"origin', "2021-03-04,AAA"],
        "header only.csv": ["", 'ORIGIN,"Extra, one",,extra'],
        "quotes.csv": [
            "\xa0",
            '"Origin_City",dep_delay,origin,ORIGIN,note',
            '"ashby, ""old"" xa",5,AAA,ignored,x',
            '"",NA," NA",,',
            '",",7',
            "back\\slash\\,1",
            "a,b,c,d,e,f",
            "a,b,c,d,e,",
            '"cut, short',
            'stray"quote,1',
            '"a" ,1',
            ' "a",1',
            "",
            ",,,",
            '"' + 'long""' * 5_000 + '",2',
        ],
    }
    return [
        {"file_name": name, "line_no": 3 * i, "line_text": line}
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]


def _make_edge_case_flights() -> list[dict]:
    nullable_columns = flight(0).keys() - {"flight_id", "cancelled", "diverted"}
    names = ("", " ", "é", "\uffee", "𝒜", "a=b'${c}")
    overrides = [
        *({column: None} for column in sorted(nullable_columns)),
        *(
            {"dep_delay": delay}
            for delay in (-0.0, 15.0, 15.01, 60.0, 60.5, 180.0, 180.5, 1e9)
        ),
        *({"distance": miles} for miles in (-1.0, 499.9, 500.0, 1499.9, 1500.0)),
        *(
            {"crs_dep_time_min": 60 * hour + minute}
            for hour in range(24)
            for minute in (0, 59)
        ),
        *({"fl_date": datetime.date(2021, 1, day)} for day in range(1, 5)),
        *({"airline": name, "origin": name} for name in names),
        *(
            {"cancelled": a, "diverted": b}
            for a, b in ((1, 1), (2, 0), (0, 2), (-1, 0))
        ),
    ]
    return [flight(-i, **fields) for i, fields in enumerate(overrides, 1)]


def _make_edge_case_predictions() -> list[dict]:
    columns = (
        "actual_class",
        "predicted_class",
        "prob_class_0",
        "prob_class_1",
        "prob_class_2",
    )
    predictions = [
        (0, 0, 1.0, 0.0, 0.0),
        (0, 0, 1.0, None, None),
        (0, 2, None, None, None),
        (3, 3, 0.35, 0.3, 0.35),
        (None, 1, 0.0, 0.0, 0.0),
    ]
    rows = [
        flight(-i, model_key=model, **dict(zip(columns, prediction, strict=True)))
        for model in ("random_forest", "Random_Forest", "")
        for i, prediction in enumerate(predictions, 1)
    ]
    return [
        *rows * 7,
        flight(-1, model_key="never judged", actual_class=3, predicted_class=0),
    ]


def _make_edge_case_reports() -> list[dict]:
    metrics = {"f1_macro": 0.5, "confusion_matrix": [[1, 2, 3], [4, 5, 6], [7, 8, 9]]}
    summaries = [
        {},
        None,
        {"b": metrics, "a": metrics, "c": {"f1_macro": None}, "d": {}, "e": None},
        {
            "only": {
                "accuracy": 1,
                "f1_weighted": 1e-7,
                "confusion_matrix": [[1, 2], [3, 4]],
            }
        },
        {"ragged": {"confusion_matrix": [[1, 2, 3], [4, 5], [6, 7, 8]]}},
        {"holed": {"confusion_matrix": [[1, 2, 3], [4, None, 6], [7, 8, 9]]}},
        {
            "random_forest": {
                "classification_report": {"0": {"support": 4.0}, "1": 0.5, "2": {}}
            }
        },
    ]
    payloads = [
        json.dumps({"dataset_shape": [], "metrics_summary": summary})
        for summary in summaries
    ]
    payloads += [
        None,
        "",
        "null",
        "7",
        "[]",
        "[{}]",
        " {} ",
        "{} x",
        "{}{}",
        "{},{}",
        "{'a': 1}",
    ]
    payloads.append(payloads[2][:-1])
    return [
        {"run_id": -i, "report_json": payload} for i, payload in enumerate(payloads, 1)
    ]


def _make_edge_case_scores() -> list[dict]:
    columns = ("run_id", "kind", "feature", "repeat_no", "score")
    rows = [
        (-1, "permutation", "week_of_year", 1, 0.1),
        (-1, "permutation", "week_of_year", 1, 0.1),
        (-1, "permutation", "week_of_year", 2, 0.2),
        (-1, "permutation", "ORIGIN", 1, 0.15),
        (-1, "impurity", "num__year", 1, 0.9),
        (-2, "permutation", "month", 1, None),
        (-2, "impurity", "cat__season_Fall", 1, 0.0),
        (-2, "impurity", "num__day", 2, 0.5),
        (-8, "permutation", "été_2b", 3, -0.5),
        (-99, "other", "day", 1, 1.0),
    ]
    return [dict(zip(columns, row, strict=True)) for row in rows]
