"""Quote and deduplicate column names derived from data values, such as ``ins_Self Pay`` or ``eth_N.A.``."""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Derive a Spark-safe column name from ``base_name`` that does not collide with ``existing_names``.

    Spark is case-insensitive, so ``ins_private`` becomes ``ins_private__2`` if ``ins_Private`` exists. Spark also
    substitutes ``${...}`` from its config and environment, even in quoted names, so ``${`` is replaced with ``$_{``.
    """
    base_name = base_name.replace("${", "$_{")
    casefolded_names = {name.upper().casefold() for name in existing_names}
    candidates = (
        base_name if suffix == 1 else f"{base_name}__{suffix}" for suffix in count(1)
    )
    return next(
        name for name in candidates if name.upper().casefold() not in casefolded_names
    )
