"""Unit tests for row-level SQL expressions. All malformed text is synthetic."""

import datetime
import random

import pytest

from gatelag.functions import clock, flight, labels, text, values
from gatelag.functions.sql import literal
from gatelag.operators.frames import create_small_frame
from gatelag.schema import FOUR_CLASS_TARGET


@pytest.fixture
def check(spark):
    def check(build_expr, data_type, expected):
        input_df = create_small_frame(spark, zip(expected), f"x {data_type}")
        assert dict(input_df.selectExpr("x", build_expr("x")).collect()) == expected

    return check


def generate_random_strings(alphabet):
    rng = random.Random(3)
    return ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3_000)]


def test_trimming_matches_python(check):
    samples = generate_random_strings(text.WHITE_SPACE + "a!~é\x01\u200b" * 4)
    check(text.trimmed, "string", {sample: sample.strip() for sample in samples})


def test_title_case_matches_python(check):
    samples = generate_random_strings("abABéÉñ '/-.3_\t[")
    check(text.title_case, "string", {sample: sample.title() for sample in samples})


def test_na_markers_match_before_trimming_and_placeholders_after(check):
    null_cases = dict.fromkeys(["", " ", "None", "#N/A", " NA ", "\tUNKNOWN", None])
    non_null_cases = {
        " None": "None",
        "#N/A ": "#N/A",
        "none": "none",
        "Unknown": "Unknown",
    }
    check(text.typed_text, "string", null_cases | non_null_cases)


def test_number_parsing_accepts_only_finite_decimals(check):
    valid = {"7.": 7, ".5": 0.5, "+3": 3, "-1E2": -100, "\xa012\t": 12}
    invalid = [
        "15d",
        "1f",
        "0x1p3",
        "1,204",
        "inf",
        "NaN",
        "1e999",
        ".",
        "1 2",
        "١",
        "",
        None,
    ]
    check(
        lambda x: values.finite_or_null(values.parse_number(x)),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = ["2021-02-29", "2020", "2020-1-2", "2020-01-08 10:00", "0000-01-01", None]
    expected = {" 2020-02-29": datetime.date(2020, 2, 29)} | dict.fromkeys(invalid)
    check(values.parse_date, "string", expected)


def test_flag_truncates_toward_zero(check):
    check(values.flag, "double", {None: 0, 0.9: 0, 1.9: 1, -1.5: -1, 2.0: 2})


def test_clip_preserves_null_and_prioritizes_lower_bound(check):
    check(
        lambda x: values.clip(x, 0.0, 10.0), "double", {None: None, -5: 0, 4: 4, 50: 10}
    )
    check(lambda x: values.clip(x, 0.0, -3.0), "double", {-5: 0, 5: 0})


def test_clock_minutes(check):
    valid = {0: 0, 59: 59, 100: 60, 2359: 1439, 2400: 0, -0.4: 0, 100.5: 60, 101.5: 62}
    invalid = [60, 2360, 2401, 2500, -1, 59.5, 1e300, float("inf"), None]
    check(clock.clock_minutes, "double", valid | dict.fromkeys(invalid))


def test_delay_class_upper_bounds_are_inclusive(check):
    three_class_cases = {
        -5: 0,
        15: 0,
        15.5: 1,
        60: 1,
        61: 2,
        180: 2,
        181: 2,
        None: None,
    }
    check(flight.delay_class, "double", three_class_cases)
    check(
        lambda x: flight.delay_class(x, FOUR_CLASS_TARGET),
        "double",
        three_class_cases | {181: 3},
    )


def test_day_part_buckets_hours(check):
    names = 5 * ["Night"] + 4 * ["Early Morning"] + 3 * ["Morning"] + 5 * ["Afternoon"]
    names += 4 * ["Evening"] + 3 * ["Night"]
    check(flight.day_part, "int", dict(enumerate(names)) | {None: None})


def test_seasons_and_distance_bands(check):
    seasons = {
        12: "Winter",
        2: "Winter",
        3: "Spring",
        8: "Summer",
        11: "Fall",
        None: None,
    }
    check(flight.season, "int", seasons)
    bands = {499.9: "Short Haul", 500: "Medium Haul", 1500: "Long Haul", None: None}
    check(flight.distance_band, "double", bands)


def test_display_labels(check):
    check(labels.class_label, "int", {0: "<=15 min", 2: ">60 min", 3: None, None: None})
    check(
        labels.model_name,
        "string",
        {"random_forest": "Random Forest", "trial": "trial"},
    )
    check(
        labels.feature_label,
        "string",
        {"DEST": "Destination Airport", "is_red": "Is Red"},
    )
    encoded = {"num__week_of_year": "week of Year", "cat__season_Fall": "Season: Fall"}
    check(labels.encoded_feature_label, "string", encoded)


def test_sql_literals_round_trip(spark):
    samples = [
        *generate_random_strings("'\\\"${}%_n\n;-")[:300],
        "${spark.app.name}",
        0.1 + 0.2,
        -(2**63),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, samples)).first()) == samples
