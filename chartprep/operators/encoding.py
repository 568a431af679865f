"""One-hot encoding. Fitting the vocabulary is separate from applying it, so that new data gets the same columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.functions.demographics import fill_unknown
from chartprep.functions.names import named, quoted, unique_column_name
from chartprep.operators.profiling import get_top_categories
from chartprep.operators.reshaping import melt_categorical
from chartprep.presets import ONE_HOT_COLUMNS, OTHER, OneHot
from chartprep.sources.files import read_json, write_json


class Indicator(NamedTuple):
    """A 0/1 indicator column. ``name`` equals ``label`` unless Spark would resolve that name incorrectly."""

    column: str
    category: str
    label: str
    name: str
    row_count: int


@dataclass(frozen=True)
class Vocabulary:
    """The prefix of each encoded column, and all indicators in output column order."""

    prefixes: Mapping[str, str]
    indicators: Sequence[Indicator]

    def of(self, column: str) -> list[Indicator]:
        """Return the indicators for a source column."""
        return [
            indicator for indicator in self.indicators if indicator.column == column
        ]

    def category(self, column: str) -> Column:
        """Return the column's value if it has an indicator, else ``OTHER``. Null is treated as ``UNKNOWN``."""
        value = fill_unknown(named(column).cast("string"))
        return F.when(
            value.isin([indicator.category for indicator in self.of(column)]), value
        ).otherwise(OTHER)

    def labels(self) -> Column:
        """Return the labels of the indicators that encoding would set in a row, one per encoded column."""
        labels = [
            F.concat(F.lit(f"{prefix}_"), self.category(column))
            for column, prefix in self.prefixes.items()
        ]
        return F.array(*labels)

    def encoded(self) -> Column:
        """Return all indicator values of an encoded row as an array."""
        return F.array(*[quoted(indicator.name) for indicator in self.indicators]).cast(
            "array<tinyint>"
        )

    def encoded_labels(self) -> Column:
        """Return the labels of the indicators that are set in an encoded row."""
        labels = F.lit([indicator.label for indicator in self.indicators]).cast(
            "array<string>"
        )
        return F.array_compact(
            F.zip_with(
                self.encoded(), labels, lambda value, label: F.when(value == 1, label)
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary as JSON."""
        indicators = [indicator._asdict() for indicator in self.indicators]
        write_json(
            spark, path, {"prefixes": dict(self.prefixes), "indicators": indicators}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a vocabulary from the JSON written by ``save``."""
        saved = read_json(spark, path)
        return cls(
            saved["prefixes"],
            [Indicator(**indicator) for indicator in saved["indicators"]],
        )


def build_one_hot_specs(sizes: Mapping[str, int] | None = None) -> list[OneHot]:
    """Return the default one-hot specs, with ``sizes`` overriding the number of categories kept per column."""
    sizes = sizes or {}
    columns = [spec.column for spec in ONE_HOT_COLUMNS]
    if any(column not in columns or size < 0 for column, size in sizes.items()):
        raise ValueError(
            f"one-hot sizes must not be negative, and must be for {columns}; got {dict(sizes)}"
        )
    return [
        spec._replace(top=sizes.get(spec.column, spec.top)) for spec in ONE_HOT_COLUMNS
    ]


def fit_vocabulary(
    df: DataFrame, specs: Sequence[OneHot] = ONE_HOT_COLUMNS, always_other: bool = False
) -> Vocabulary:
    """Find the most frequent values of each column present, breaking ties by code point. Triggers one job.

    ``OTHER`` gets an indicator only if some row needs it. Set ``always_other`` when fitting for unseen data.
    """
    specs = [spec for spec in specs if spec.column in df.columns]
    if not specs:
        return Vocabulary({}, [])
    # Add a constant column to get the total row count in the same pass.
    melted = melt_categorical(
        df.withColumn("_all", F.lit("")), ["_all", *[spec.column for spec in specs]]
    )
    counts = melted.groupBy(
        "column_name", fill_unknown("category").alias("category")
    ).agg(F.count("*").alias("row_count"))
    top_rows = get_top_categories(
        counts, max(1, *[spec.top for spec in specs])
    ).collect()
    total_count = sum(row.row_count for row in top_rows if row.column_name == "_all")

    indicators: list[Indicator] = []
    for column, top_n, prefix in specs:
        top_counts = {
            row.category: row.row_count
            for row in top_rows
            if row.column_name == column and row.place <= top_n
        }
        other_count = total_count - sum(top_counts.values())
        if other_count or always_other:
            top_counts[OTHER] = top_counts.get(OTHER, 0) + other_count
        for category in sorted(top_counts):
            label = f"{prefix}_{category}"
            name = unique_column_name(
                label, [*df.columns, *[indicator.name for indicator in indicators]]
            )
            indicators.append(
                Indicator(column, category, label, name, top_counts[category])
            )
    return Vocabulary({spec.column: spec.prefix for spec in specs}, indicators)


def encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the vocabulary's columns with their indicators, appended as the last columns.

    An out-of-vocabulary value sets ``OTHER``, or encodes as all zeros if there is no such indicator.
    """
    positions, indicators = {}, {}
    for column in vocabulary.prefixes:
        categories = F.lit(
            [indicator.category for indicator in vocabulary.of(column)]
        ).cast("array<string>")
        positions[column] = F.array_position(categories, vocabulary.category(column))
        for position, indicator in enumerate(vocabulary.of(column), start=1):
            indicators[indicator.name] = F.expr(
                f"tinyint({quoted(column)} = {position})"
            )
    return df.withColumns(positions).withColumns(indicators).drop(*positions)


def decode(df: DataFrame, prefix: str) -> Column:
    """Return the name of the ``prefix`` column with the max non-null value (first on ties), else ``<prefix>OTHER``."""
    names = [name for name in df.columns if name.startswith(prefix)]
    if not names:
        return F.lit(prefix + OTHER)
    values = F.array(
        *[F.expr(f"nanvl(try_cast({quoted(name)} AS DOUBLE), NULL)") for name in names]
    )
    argmax = F.array_position(values, F.array_max(values)).cast("int")
    return F.coalesce(F.try_element_at(F.lit(names), argmax), F.lit(prefix + OTHER))
