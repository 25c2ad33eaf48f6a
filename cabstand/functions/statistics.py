"""Bivariate aggregates. Each returns null when a constant column makes it undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values above HUGE are scaled down by HUGE_UNIT, a power of two, so their squares do not overflow.
HUGE, HUGE_UNIT = 2.0**400, 2.0**600


def has_variance(value: Column) -> Column:
    """Return whether a group has at least two distinct values.

    A variance merged from partial aggregates has too much floating-point error for this check.
    """
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r for any finite ``x`` and a ``y`` with magnitude below ``HUGE``."""

    def correlate_with_y(column: Column) -> Column:
        return F.try_divide(
            F.covar_pop(column, y), F.stddev_pop(column) * F.stddev_pop(y)
        )

    r = F.when(F.max(F.abs(x)) > HUGE, correlate_with_y(x / HUGE_UNIT)).otherwise(
        correlate_with_y(x)
    )
    return F.when(has_variance(x) & has_variance(y), r)


def slope(x: Column, y: Column) -> Column:
    """Compute the slope of the least-squares regression of ``y`` on ``x``."""
    return F.when(has_variance(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def intercept(x: Column, y: Column) -> Column:
    """Compute the intercept of the least-squares regression of ``y`` on ``x``."""
    return F.avg(y) - slope(x, y) * F.avg(x)
