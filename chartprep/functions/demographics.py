"""Column expressions for ages and demographic categories."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartprep.presets import AGE_BRACKETS, AGE_CAP, UNKNOWN


def capped_age(
    reference_date: Column | str, birth_date: Column | str, cap: int = AGE_CAP
) -> Column:
    """Return the difference in calendar years, capped at ``cap``; null if negative or unknown."""
    years = F.year(reference_date) - F.year(birth_date)
    return F.when(years >= 0, F.least(years, F.lit(cap))).cast("long")


def age_bracket(age: Column, brackets: Mapping[str, int] = AGE_BRACKETS) -> Column:
    """Return the age bracket label, or null if the age is unknown or below all brackets."""
    labels_desc = sorted(brackets, key=brackets.get, reverse=True)
    return F.coalesce(*[F.when(age >= brackets[label], label) for label in labels_desc])


def fill_unknown(category: Column | str) -> Column:
    """Replace null categories with ``UNKNOWN``."""
    return F.coalesce(category, F.lit(UNKNOWN))
