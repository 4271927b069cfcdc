import csv
import datetime
import io
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions.csv_text import split_fields, parse_value
from riskloom.functions.numbers import format_percent, safe_divide, integer_divide
from riskloom.functions.randomness import normal, uniform
from riskloom.functions.scores import risk_band, sigmoid
from riskloom.functions.transactions import is_night, is_weekend
from riskloom.runtime import create_small_dataframe
from riskloom.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING, schema
from tests.support import day


def apply_column_function(spark, function, values, data_type):
    df = create_small_dataframe(
        spark, [(value,) for value in values], schema(x=data_type)
    )
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def test_is_weekend_covers_friday_to_sunday(spark):
    thursday_to_monday = [day(0), day(1), day(2), day(3), day(4), None]
    assert apply_column_function(spark, is_weekend, thursday_to_monday, DATE) == [
        0,
        1,
        1,
        1,
        0,
        0,
    ]


def test_is_night_starts_at_18_and_excludes_early_morning(spark):
    assert apply_column_function(
        spark, is_night, [-1, 0, 17, 18, 23, 24, None], INT
    ) == [0, 0, 0, 1, 1, 1, 0]


def test_probability_at_threshold_maps_to_higher_risk_band(spark):
    probabilities = [1.0, 0.385489, 0.385488, 0.217986, 0.217985, float("nan"), None]
    assert apply_column_function(spark, risk_band, probabilities, DOUBLE) == [
        1,
        1,
        2,
        9,
        10,
        10,
        10,
    ]


def test_sigmoid_is_bounded_for_extreme_log_odds(spark):
    assert apply_column_function(spark, sigmoid, [-1e300, 0.0, 1e300], DOUBLE) == [
        0.0,
        0.5,
        1.0,
    ]


def test_formats_ratios_as_percentages(spark):
    formatted = apply_column_function(
        spark, lambda x: format_percent(safe_divide(F.lit(1), x)), [8, 3, 0], INT
    )
    assert formatted == ["12.50%", "33.33%", None]


def test_integer_divide_is_exact_beyond_double_precision(spark):
    assert apply_column_function(
        spark, lambda x: integer_divide(x, 10), [2**62 + 9], BIGINT
    ) == [(2**62 + 9) // 10]


def test_random_samples_match_distribution_and_vary_by_purpose_and_seed(spark):
    samples_df = spark.range(20_000).select(
        uniform("a", 0, "id"),
        normal("a", 0, "id"),
        normal("b", 0, "id"),
        normal("a", 1, "id"),
    )
    uniform_samples, normal_samples, other_purpose_samples, other_seed_samples = zip(
        *samples_df.collect()
    )
    assert 0 <= min(uniform_samples) and max(uniform_samples) < 1
    assert statistics.mean(uniform_samples) == pytest.approx(0.5, abs=0.01)
    assert statistics.mean(normal_samples) == pytest.approx(0, abs=0.03)
    assert statistics.stdev(normal_samples) == pytest.approx(1, abs=0.03)
    assert abs(statistics.correlation(normal_samples, other_purpose_samples)) < 0.03
    assert abs(statistics.correlation(normal_samples, other_seed_samples)) < 0.03


def parse_fields(spark, lines, separator):
    return apply_column_function(
        spark, lambda x: split_fields(x, separator), lines, STRING
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    rows=st.lists(
        st.lists(st.text(' ;,|"\\$aé端'), min_size=2, max_size=5), min_size=10
    ),
    separator=st.sampled_from(";,|"),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, rows, separator, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, quoting=quoting).writerows(rows)
    assert parse_fields(spark, buffer.getvalue().splitlines(), separator) == rows


def test_split_fields_rejects_only_unterminated_quotes(spark):
    # Synthetic lines; the first three are intentionally malformed.
    lines = ['a;"b', '"', 'a;"b""', 'a;5" screen', '"a"b;c']
    assert parse_fields(spark, lines, ";") == [
        None,
        None,
        None,
        ["a", '5" screen'],
        ["ab", "c"],
    ]


def test_long_fields_are_not_truncated(spark):
    value = 'x";' * 100_000
    escaped = value.replace('"', '""')
    assert parse_fields(spark, [f'1;"{escaped}";'], ";") == [["1", value, ""]]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            INT,
            {"7": 7, "-1": -1, "007": 7},
            ["+7", " 7", "7 ", "7.0", "9pm", "٧", "3000000000"],
        ),
        (BIGINT, {"3000000000": 3_000_000_000}, ["9" * 20, "1e3", "-"]),
        (
            DOUBLE,
            {"1.50": 1.5, "-2": -2.0, ".5": 0.5},
            ["1e3", "1,5", "inf", "1.5d", "9" * 400],
        ),
        (
            BOOLEAN,
            {"1": True, "0": False, "tRuE": True, "FALSE": False},
            ["yes", "t", "2"],
        ),
        (
            DATE,
            {"2020-02-29": datetime.date(2020, 2, 29)},
            ["2019-02-29", "2020-2-3", "2020-02-03 10:00", "03/02/2020", "0000-01-01"],
        ),
    ],
)
def test_parse_value_casts_strictly(spark, data_type, readable, unreadable):
    values = apply_column_function(
        spark, lambda x: parse_value(x, data_type), [*readable, *unreadable], STRING
    )
    assert values == [*readable.values(), *[None] * len(unreadable)]


def test_null_markers_require_exact_match(spark):
    raw_values = ["", "NA", "N/A", "NaN", "null", "NULL", "na", " NA", "Nulo"]
    values = apply_column_function(
        spark, lambda x: parse_value(x, STRING), raw_values, STRING
    )
    assert values == [*[None] * 6, "na", " NA", "Nulo"]
