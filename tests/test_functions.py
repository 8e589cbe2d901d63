from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import collect_tuples
from wattledger.functions import clock, exact, ratings

AMOUNTS = st.decimals(-(10**9), 10**9, places=3)


def round_half_away_from_zero(value: Fraction) -> Decimal:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents) / 100


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=50, max_size=50))
@example(
    [
        (Decimal(a), Decimal(b))
        for a, b in [("1.005", 1), (-1, 8), (1, -200), (1, 0), (0, 3)]
    ]
)
@example([(Decimal("4999999.999"), Decimal(10**9))])
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(30,3), b decimal(30,3)")
    expected = [
        round_half_away_from_zero(Fraction(a) / Fraction(b)) if b else None
        for a, b in pairs
    ]
    assert [row[0] for row in df.select(exact.ratio2("a", "b")).collect()] == expected


def test_sum_squared_deviations_keeps_precision_with_large_mean(spark):
    df = spark.sql("SELECT explode(array(9999999.001, 9999999.002)) AS x")
    x = F.col("x")
    deviations = exact.sum_squared_deviations(F.count(x), exact.total(x), F.sum(x * x))
    assert df.agg(deviations).first()[0] == pytest.approx(5e-7, rel=1e-12)


def test_clip_at_zero_preserves_nulls(spark):
    df = spark.sql("SELECT explode(array(-1.5, NULL, 2.5)) AS x")
    assert collect_tuples(df.select(exact.clip_at_zero("x"))) == [(0,), (None,), (2.5,)]


@pytest.mark.parametrize(
    ("time", "quarter"),
    [
        (datetime(2024, 3, 31, 2, 44, 59, 999999), "2024-03-31 02:30:00"),
        (datetime(2024, 10, 27, 2, 15), "2024-10-27 02:15:00"),
        (datetime(1969, 12, 31, 23, 59, 59, 500000), "1969-12-31 23:45:00"),
    ],
)
def test_time_buckets_are_independent_of_session_time_zone(spark, time, quarter):
    bucket_index = clock.time_bucket_index(
        clock.timestamp_literal(time), clock.QUARTER_HOUR
    )
    labels = clock.time_bucket_start(
        bucket_index, clock.QUARTER_HOUR
    ), clock.month_label(clock.timestamp_literal(time))
    assert collect_tuples(spark.range(1).select(*labels)) == [(quarter, quarter[:7])]


def test_forecast_grade_upper_bounds_are_exclusive(spark):
    errors = spark.sql("SELECT explode(array(19.9, 20, 40, 60, NULL)) AS mape")
    grades = [
        row[0] for row in errors.select(ratings.forecast_grade(F.col("mape"))).collect()
    ]
    assert grades == ["Excellent", "Good", "Acceptable", "Needs improvement", None]
