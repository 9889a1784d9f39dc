from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col

from creditloom.functions import dates, labels, money, numbers, tails
from tests import brute_force


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over the given values of column ``x``."""

    def run(expression, values, data_type):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return run


def test_parse_yymmdd_accepts_exactly_the_dates_from_1969_to_2068(spark):
    parsed_df = (
        spark.range(-200, 1_001_300)
        .select("id", dates.parse_yymmdd("int(id)"))
        .dropna()
    )
    days = (date(1969, 1, 1) + timedelta(offset) for offset in range(36_525))
    assert dict(parsed_df.collect()) == {
        int(day.strftime("%y%m%d")): day for day in days
    }


def test_parse_yymmdd_returns_null_for_null_and_out_of_range_values(evaluate):
    assert (
        evaluate(dates.parse_yymmdd("x"), [None, 2**31 - 1, -(2**31)], "int")
        == [None] * 3
    )


def test_epoch_seconds_ignores_session_time_zone(evaluate, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    days = [date(1969, 12, 31), date(2068, 12, 31), None]
    assert evaluate(dates.epoch_seconds("x"), days, "date") == [
        -86_400,
        3_124_137_600,
        None,
    ]


def test_withdrawal_types_require_exact_match(evaluate):
    types = [
        "withdrawal",
        "withdrawal in cash",
        "Withdrawal",
        "withdrawal ",
        "credit",
        None,
    ]
    assert evaluate(money.signed_amount("5", "x"), types, "string") == [
        -5,
        -5,
        5,
        5,
        5,
        5,
    ]
    assert evaluate(money.normalize_type("x"), types, "string") == [
        "withdrawal",
        "withdrawal",
        *types[2:],
    ]


def test_to_cents_is_exact_up_to_max_amount(evaluate):
    amounts = ["0.07", "-1.15", "999999999999.99"]
    assert evaluate(money.to_cents("cast(x AS decimal(14,2))"), amounts, "string") == [
        7,
        -115,
        99_999_999_999_999,
    ]


def test_labels(evaluate):
    assert evaluate(labels.binary_status("x"), [1, -1, 0, 7, None], "int") == [
        1,
        0,
        0,
        0,
        None,
    ]
    assert evaluate(labels.predicted_status("x"), [0.5, 0.5000001, None], "double") == [
        0,
        1,
        None,
    ]
    assert evaluate(
        labels.probability(col("x")), [-1e300, -28.0, 0.0, 1e300, None], "double"
    ) == [0, 0, 0.5, 1, None]


def test_nearest_value_rounds_down_on_ties(evaluate):
    values = [0, 18, 19, 36, 37, 54, 55, 900, None]
    nearest = numbers.nearest_value("x", [12, 24, 48, 60])
    assert evaluate(nearest, values, "int") == [12, 12, 24, 24, 48, 48, 60, 60, None]


def test_bin_index_assigns_edges_to_upper_bin_and_max_to_last_bin(evaluate):
    assert evaluate(numbers.bin_index("x", "0", "175", 25), range(176), "int") == [
        min(x // 7, 24) for x in range(176)
    ]


def test_uniform_draw_is_deterministic_for_seed_and_key(evaluate):
    assert evaluate(numbers.uniform_draw("x", 42), [1], "bigint") == [
        pytest.approx(0.3479, abs=5e-5)
    ]


@examples(deadline=None, database=None, derandomize=True)
@given(
    st.floats(-40, 40), st.sampled_from([1, 2, 5, 30, 99, 101, 6_000, 999_999, 10**7])
)
def test_student_t_p_value_matches_numerical_integration(t, dof):
    assert tails.student_t_p_value(t, dof) == pytest.approx(
        brute_force.student_p_value(t, dof), abs=1e-7
    )


@examples(deadline=None, database=None, derandomize=True)
@given(st.floats(1e-6, 400), st.sampled_from([1, 2, 3, 4, 9, 250]))
def test_chi_square_p_value_matches_numerical_integration(statistic, dof):
    expected = brute_force.chi_square_p_value(statistic, dof)
    assert tails.chi_square_p_value(statistic, dof) == pytest.approx(
        expected, rel=1e-8, abs=1e-25
    )
