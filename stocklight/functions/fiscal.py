"""Fiscal calendar helpers. A fiscal year starts on 1 April by default and is labeled by the year it starts in."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_date, month, pmod, year

FISCAL_START_MONTH = 4


def fiscal_year(day: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    return year(day) - (month(day) < start_month).cast("int")


def fiscal_period(day: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the one-based month number within the fiscal year."""
    return pmod(month(day) - start_month, 12) + 1


def fiscal_year_start(
    day: Column | str, start_month: int = FISCAL_START_MONTH
) -> Column:
    return make_date(fiscal_year(day, start_month), lit(start_month), lit(1))
