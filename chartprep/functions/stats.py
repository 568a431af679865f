"""Statistical expressions that Spark lacks or that need numerical safeguards."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_INTEGRATION_STEPS = 10_000


def stable_stddev(column: Column | str, sample: bool = False) -> Column:
    """Compute the population or sample standard deviation, returning exactly 0.0 for a constant column.

    Floating-point error could otherwise leave a tiny deviation, and dividing by it would inflate any other value.
    """
    stddev = F.stddev_samp(column) if sample else F.stddev_pop(column)
    return F.when(
        (F.min(column) == F.max(column)) & (stddev < math.inf), 0.0
    ).otherwise(stddev)


def iqr_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the outlier bounds, 1.5 interquartile ranges below ``q1`` and above ``q3``."""
    margin = 1.5 * (q3 - q1)
    return q1 - margin, q3 + margin


def t_test_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Compute the two-sided p-value for Student's t distribution, to about 1e-5. Intended for a few summary rows.

    With ``t = sqrt(df) * tan(angle)`` the density is proportional to ``cos(angle) ** (df - 1)`` on a finite range, so
    the p-value is a ratio of two integrals, each approximated with the midpoint rule.
    """
    sqrt_dof = F.sqrt(degrees_of_freedom)

    def integrate_tail(start: Column) -> Column:
        # The density falls by a factor of more than e ** 70 within 12 / sqrt(df).
        step = F.least(math.pi / 2 - start, 12 / sqrt_dof) / _INTEGRATION_STEPS
        return step * F.aggregate(
            F.sequence(F.lit(1), F.lit(_INTEGRATION_STEPS)),
            F.lit(0.0),
            lambda acc, i: acc
            + F.pow(F.cos(start + (i - 0.5) * step), degrees_of_freedom - 1),
        )

    return integrate_tail(F.atan(F.abs(t) / sqrt_dof)) / integrate_tail(F.lit(0.0))
