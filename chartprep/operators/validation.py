"""Validate a feature table for required columns, unique admissions, value ranges and binary indicators."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep import presets
from chartprep.functions.names import quoted
from chartprep.functions.numbers import double_sql, number_sql
from chartprep.operators.joins import flag_duplicate_keys
from chartprep.operators.profiling import duplicate_count_sql


@dataclass(frozen=True)
class ValidationRules:
    """Constraints that a feature table must satisfy. Rules for absent columns are skipped."""

    key: str = "hadm_id"
    critical_columns: Sequence[str] = presets.CRITICAL_FEATURE_COLUMNS
    bounds: Mapping[str, presets.Bounds] = field(
        default_factory=presets.FEATURE_BOUNDS.copy
    )
    indicator_prefixes: tuple[str, ...] = presets.INDICATOR_PREFIXES

    def indicators(self, df: DataFrame) -> list[str]:
        """Return the names of the table's one-hot columns."""
        return [name for name in df.columns if name.startswith(self.indicator_prefixes)]

    def out_of_range(self, df: DataFrame) -> dict[str, str]:
        """Return a SQL condition per bounded column that matches missing, unparseable or out-of-range values."""

        def build_condition(name: str, bounds: presets.Bounds) -> str:
            value_sql = number_sql(df.schema[name])
            above_low = f"{value_sql} {'>' if bounds.low_open else '>='} {double_sql(bounds.low)}"
            below_high = f"{value_sql} {'<' if bounds.high_open else '<='} {double_sql(bounds.high)}"
            return f"(({above_low} AND {below_high}) IS NOT TRUE)"

        columns = set(df.columns)
        return {
            name: build_condition(name, bounds)
            for name, bounds in self.bounds.items()
            if name in columns
        }

    def non_binary(self, df: DataFrame) -> dict[str, str]:
        """Return a SQL condition per indicator that matches values other than 0 or 1."""
        numeric_exprs = {
            name: number_sql(df.schema[name]) for name in self.indicators(df)
        }
        return {
            name: f"(NOT ({expr} <=> 0 OR {expr} <=> 1))"
            for name, expr in numeric_exprs.items()
        }

    def unset(self, df: DataFrame) -> dict[str, str]:
        """Return a SQL condition per indicator that matches null or NaN."""
        return {
            name: f"({number_sql(df.schema[name])} IS NULL)"
            for name in self.indicators(df)
        }

    def row_faults(self, df: DataFrame) -> dict[str, str]:
        """Return the SQL condition for each row-level violation, keyed by violation name."""
        checks = {
            "bad": self.out_of_range(df),
            "nonbinary": self.non_binary(df),
            "nan": self.unset(df),
        }
        return {
            f"{name}__{kind}": sql
            for kind, conditions in checks.items()
            for name, sql in conditions.items()
        }

    def any_fault(self, df: DataFrame) -> str:
        """Return a SQL condition that matches rows with any violation in ``row_faults``."""
        return f"({' OR '.join(['false', *self.out_of_range(df).values(), *self.non_binary(df).values()])})"


DEFAULT_RULES = ValidationRules()


def _count_true_sql(conditions: Iterable[str]) -> str:
    return " + ".join(["0L", *[f"bigint({condition})" for condition in conditions]])


@dataclass(frozen=True)
class ValidationReport:
    """Validation results for one table. ``duplicate_keys`` is None if the key column is absent."""

    rows: int
    columns: int
    missing_columns: Sequence[str]
    key: str
    duplicate_keys: int | None
    range_issues: Mapping[str, int]
    indicator_columns: int
    non_binary_cells: int
    null_cells: int

    @property
    def is_critical(self) -> bool:
        """Whether the table is unusable because it lacks a critical column or has duplicate admissions."""
        return bool(self.missing_columns or self.duplicate_keys)

    @property
    def has_failing_rows(self) -> bool:
        """Whether ``find_row_issues`` would return any rows."""
        return bool(
            self.duplicate_keys
            or self.non_binary_cells
            or any(self.range_issues.values())
        )

    def metrics(self) -> dict[str, int | None]:
        """Return all results as counts keyed by metric name."""
        return {
            "rows": self.rows,
            "columns": self.columns,
            "missing_columns": len(self.missing_columns),
            f"duplicate_{self.key}": self.duplicate_keys,
            **{f"range_{name}": count for name, count in self.range_issues.items()},
            "ohe_cols": self.indicator_columns,
            "ohe_non_binary_count": self.non_binary_cells,
            "ohe_nan_count": self.null_cells,
        }


def validate(df: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> ValidationReport:
    """Run one job that counts the table's faulty cells and repeated keys, in a single scan."""
    range_conditions = rules.out_of_range(df)
    row_count, duplicate_count, non_binary_count, null_count, *out_of_range_counts = (
        df.selectExpr(
            "count(*)",
            duplicate_count_sql(rules.key) if rules.key in df.columns else "NULL",
            f"coalesce(sum({_count_true_sql(rules.non_binary(df).values())}), 0) AS non_binary",
            f"coalesce(sum({_count_true_sql(rules.unset(df).values())}), 0) AS nulls",
            *[f"count_if({condition})" for condition in range_conditions.values()],
        ).collect()[0]
    )
    return ValidationReport(
        rows=row_count,
        columns=len(df.drop("row_id").columns),
        missing_columns=[
            name for name in rules.critical_columns if name not in df.columns
        ],
        key=rules.key,
        duplicate_keys=duplicate_count,
        range_issues=dict(zip(range_conditions, out_of_range_counts, strict=True)),
        indicator_columns=len(rules.indicators(df)),
        non_binary_cells=non_binary_count,
        null_cells=null_count,
    )


def find_row_issues(
    df: DataFrame, rules: ValidationRules = DEFAULT_RULES, keys_repeat: bool = True
) -> DataFrame:
    """Return the ids of rows that violate a rule, with one 0/1 column per rule.

    All rows that share a duplicate key are included. If the keys are known to be unique, set ``keys_repeat`` to False
    to avoid a shuffle.
    """
    id_columns = [
        name
        for name in dict.fromkeys([*presets.ID_COLUMNS, rules.key])
        if name in df.columns
    ]
    conditions = rules.row_faults(df)
    flags = [
        f"tinyint({condition}) AS {quoted(name)}"
        for name, condition in conditions.items()
    ]
    invalid_df = df.filter(rules.any_fault(df))
    if rules.key not in df.columns:
        return invalid_df.selectExpr(*id_columns, *flags)
    duplicate_flag = quoted(f"{rules.key}__duplicate")
    if not keys_repeat:
        return invalid_df.selectExpr(*id_columns, f"0Y AS {duplicate_flag}", *flags)
    # Most rows are valid, so they carry only their ids and a null through the duplicate key check.
    packed_flags = f"if({rules.any_fault(df)}, array({', '.join(conditions.values())}), NULL) AS _faults"
    unpacked_flags = [
        f"tinyint(_faults[{index}] IS TRUE) AS {quoted(name)}"
        for index, name in enumerate(conditions)
    ]
    return (
        flag_duplicate_keys(
            df.selectExpr(*id_columns, packed_flags), rules.key, "_repeated"
        )
        .filter("_repeated OR _faults IS NOT NULL")
        .selectExpr(
            *id_columns, f"tinyint(_repeated) AS {duplicate_flag}", *unpacked_flags
        )
    )


def _true_condition_names(conditions: Mapping[str, str]) -> Column:
    names = sorted(conditions)
    flags = F.expr(
        f"CAST(array({', '.join(conditions[name] for name in names)}) AS ARRAY<BOOLEAN>)"
    )
    return F.array_compact(
        F.zip_with(flags, F.lit(names).cast("array<string>"), F.when)
    )


def issue_names(issues: DataFrame) -> Column:
    """Return the sorted names of the rules violated by each row from ``find_row_issues``."""
    return _true_condition_names(
        {name: f"{quoted(name)} = 1" for name in issues.columns if "__" in name}
    )


def with_violations(df: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Add row-level violation counts (``range_faults``, ``indicator_faults``) and violation names (``faults``)."""
    return df.withColumns(
        {
            "range_faults": F.expr(_count_true_sql(rules.out_of_range(df).values())),
            "indicator_faults": F.expr(_count_true_sql(rules.non_binary(df).values())),
            "faults": _true_condition_names(rules.row_faults(df)),
        }
    )
