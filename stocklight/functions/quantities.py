"""Parsing and exact aggregation of quantities, which arrive as decimal strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, lit, try_divide

QUANTITY = "decimal(18,3)"
WHOLE_QUANTITY_TYPE = "decimal(18,0)"
TOTAL_TYPE = "decimal(28,3)"
WHOLE_TOTAL_TYPE = "decimal(28,0)"


def parse_quantity(column: str, data_type: str = QUANTITY) -> Column:
    """Parse a decimal string, rounding half away from zero.

    Non-numeric input fails the job with an error that includes the value, regardless of ANSI mode. Silently casting
    it to null would overstate the available-to-promise quantity.
    """
    return expr(
        f"CASE WHEN {column} IS NOT NULL THEN coalesce(try_cast({column} AS {data_type}),"
        f" raise_error(concat('{column} is not a number: ', {column}))) END"
    )


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def sum_as_type(value: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Return the sum cast to ``data_type``, or null if all values are null."""
    return F.sum(value).cast(data_type)


def sum_or_zero(value: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Return the sum cast to ``data_type``, or 0 if all values are null."""
    return zero_if_null(F.sum(value)).cast(data_type)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
