"""Parse numbers from strings and compute ratios without failing on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from chartprep.functions.names import quoted

_WITHOUT_EXPONENT = r"^ *[+-]?[0-9]+(\.[0-9]*)? *\z"
_DECIMAL = r"^ *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *\z"
_PLAIN = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_whole_number(column_name: str) -> Column:
    """Parse a column as a decimal number truncated toward zero; null if malformed or outside the 64-bit range.

    Accepts a sign, a decimal point, an exponent and surrounding spaces. The exponent is applied by shifting the
    decimal point within the digit string, because casting through double or decimal would round long numbers.
    """
    text = f"CAST({quoted(column_name)} AS STRING)"
    sign, integer, fraction, exponent = (
        f"regexp_extract({text}, r'{_DECIMAL}', {group})" for group in (1, 2, 3, 4)
    )
    digits = f"trim(LEADING '0' FROM {integer} || {fraction})"
    digits_before_point = f"length({digits}) - length({fraction}) + coalesce(try_cast({exponent} AS DOUBLE), 0)"
    return F.expr(f"""try_cast(CASE
            WHEN {text} RLIKE r'{_WITHOUT_EXPONENT}' THEN substring_index(trim({text}), '.', 1)
            WHEN {text} RLIKE r'{_DECIMAL}'
            THEN {sign} || '0' || rpad({digits}, CAST(least(greatest({digits_before_point}, 0), 20) AS INT), '0')
        END AS BIGINT)""")


def parse_plain_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double; null for ``<0.1``, ``1e3``, etc."""
    return F.when(text.rlike(_PLAIN), text.try_cast("double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0.0 if either operand is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def bounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``ratio_or_zero`` clipped to [0, 1]."""
    return F.least(
        F.greatest(F.lit(0.0), ratio_or_zero(numerator, denominator)), F.lit(1.0)
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def number_sql(field: StructField) -> str:
    """Return a SQL expression that reads a column as a number, with NaN and unparseable values as null.

    Integral columns need no guard. Omitting it keeps the generated code for a wide table small enough for the JVM to
    compile, which makes it several times faster.
    """
    name = quoted(field.name)
    return (
        name
        if isinstance(field.dataType, IntegralType)
        else f"nanvl(try_cast({name} AS DOUBLE), NULL)"
    )


def double_sql(value: float) -> str:
    """Return a SQL expression for the exact double value, including infinities and NaN."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"
