from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col, current_date, lit

from stocklight import clock
from stocklight.functions import codes, dates, fiscal, quantities, statistics


def evaluate_column_function(spark, column_fn, values):
    rows = (
        spark.tvf.explode(lit(list(values)))
        .toDF("value")
        .select(column_fn(col("value")))
        .collect()
    )
    return dict(zip(values, (row[0] for row in rows)))


def check(spark, column_fn, expected):
    assert evaluate_column_function(spark, column_fn, expected) == expected


def test_only_null_empty_and_spaces_are_blank(spark):
    expected = {None: True, "": True, "  ": True, "\t": False, " A": False}
    check(spark, codes.is_blank, expected)
    check(spark, lambda value: ~codes.all_non_blank(value), expected)


def test_code_ranges_compare_lexicographically(spark):
    expected = {
        "7499": False,
        "7500": True,
        "750B": True,
        "7599": True,
        "7600": False,
        None: None,
    }
    check(spark, lambda value: codes.in_code_range(value, "7500", "7600"), expected)


def test_whole_quantities_round_half_away_from_zero(spark):
    expected = {
        "2.500": Decimal(3),
        "-2.500": Decimal(-3),
        "0.4996": Decimal(0),
        None: None,
    }
    check(
        spark,
        lambda _: quantities.parse_quantity("value", quantities.WHOLE_QUANTITY_TYPE),
        expected,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("text", ["abc", ""])
def test_non_numeric_quantity_raises(spark, settings, ansi, text):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match=f"value is not a number: {text}"):
        evaluate_column_function(
            spark, lambda _: quantities.parse_quantity("value"), ["1", text]
        )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_service_timestamps_are_utc_regardless_of_session_time_zone(
    spark, settings, zone
):
    settings({"spark.sql.session.timeZone": zone})
    expected = {
        "/Date(1710037800123)/": datetime(2024, 3, 10, 2, 30, 0, 123000),
        "/Date(1704067200000+0060)/": datetime(2024, 1, 1),
        "/Date(253402300799999)/": datetime(9999, 12, 31, 23, 59, 59, 999000),
        "/Date(253402300800000)/": None,
        "/Date(99999999999999999999)/": None,
        "/Date(-86400000)/": None,
        " /Date(0)/": None,
        "2024-01-01": None,
        None: None,
    }
    check(spark, dates.service_timestamp, expected)


def test_lenient_parsing_ignores_epoch_sign_and_accepts_iso_and_custom_formats(
    spark, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    expected = {
        "/Date(-86400000)/": datetime(1970, 1, 2),
        "/Date()/": None,
        "2024-01-31": datetime(2024, 1, 31),
        "2024-01-31T10:20:30": datetime(2024, 1, 31, 10, 20, 30),
        "2024-01-31T10:20:30+02:00": datetime(2024, 1, 31, 8, 20, 30),
        "31.01.2024": datetime(2024, 1, 31),
        "0000-00-00": None,
        "2024": None,
    }
    check(
        spark,
        lambda value: dates.parse_timestamp_lenient(value, ["dd.MM.yyyy"]),
        expected,
    )


def test_parses_service_durations(spark):
    expected = {
        "PT13H05M09S": timedelta(hours=13, minutes=5, seconds=9),
        "PT": None,
        "PT5M": None,
        "13:05:09": None,
    }
    check(spark, dates.service_duration, expected)


def test_aware_datetime_converts_to_naive_utc():
    assert dates.as_utc(
        datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2025, 1, 1)


def test_env_var_overrides_current_date(monkeypatch):
    monkeypatch.setenv(clock.TODAY_ENV_VAR, "2024-03-01")
    monkeypatch.delenv(clock.LAST_RUN_ENV_VAR)
    assert (clock.months_ago(0), clock.months_ago(15)) == (
        date(2024, 3, 1),
        date(2022, 12, 1),
    )
    assert clock.last_run() == datetime(2024, 2, 29)


def test_reference_date_defaults_to_current_date(spark, monkeypatch):
    monkeypatch.delenv(clock.TODAY_ENV_VAR)
    assert spark.range(1).select(dates.days_before(current_date() - 3)).first()[0] == 3


def test_fiscal_year_begins_on_first_day_of_start_month(spark):
    march_end = date(2024, 3, 31)
    april_start = date(2024, 4, 1)
    check(spark, fiscal.fiscal_year, {march_end: 2023, april_start: 2024})
    check(spark, fiscal.fiscal_period, {march_end: 12, april_start: 1})
    check(
        spark,
        fiscal.fiscal_year_start,
        {march_end: date(2023, 4, 1), april_start: april_start},
    )
    check(
        spark,
        lambda date_col: fiscal.fiscal_year(date_col, start_month=1),
        {march_end: 2024},
    )


@pytest.mark.parametrize("filled", [[5.0], [1.0, 2.0, 9.0], [1e9 + 0.5] * 12])
def test_missing_periods_count_as_zero(spark, filled):
    quantities_df = spark.tvf.explode(lit(filled)).toDF("qty")
    padded_series = filled + [0.0] * (12 - len(filled))
    actual = quantities_df.agg(
        statistics.mean_over_periods("qty", 12),
        statistics.stddev_over_periods("qty", 12),
    ).first()
    assert tuple(actual) == pytest.approx((fmean(padded_series), pstdev(padded_series)))
