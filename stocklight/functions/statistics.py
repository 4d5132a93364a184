"""Aggregates for sparse series over a fixed number of periods. Periods without demand have no row and count as 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sqrt, var_pop


def mean_over_periods(value: Column | str, num_periods: int) -> Column:
    return F.sum(value).cast("double") / num_periods


def stddev_over_periods(value: Column | str, num_periods: int) -> Column:
    """Return the population standard deviation, treating missing periods as 0.

    Adds the variance within observed periods to the variance between observed and missing periods. Both terms are
    non-negative, which avoids catastrophic cancellation when demand is nearly constant.
    """
    observed_fraction = count(value) / num_periods
    observed_mean = F.sum(value).cast("double") / count(value)
    return sqrt(
        observed_fraction
        * (var_pop(value) + (1 - observed_fraction) * observed_mean * observed_mean)
    )
