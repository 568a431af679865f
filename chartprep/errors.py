"""Exceptions raised for invalid job input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """A table is missing required columns."""


class DuplicateKeyError(ValueError):
    """One side of a one-to-one join has duplicate keys."""


class ValidationError(ValueError):
    """Strict validation found a critical problem. ``report`` holds all findings."""

    def __init__(self, message: str, report: object):
        super().__init__(message)
        self.report = report


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Fail fast if ``df`` is missing any of ``columns``. ``table`` is the name shown in the error message."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing_columns)}"
        )
