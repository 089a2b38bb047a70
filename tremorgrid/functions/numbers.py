"""Missing value handling, number parsing and the rounding rules for published scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, rint, when
from pyspark.sql.types import DoubleType

JSON_NUMBER_PATTERN = (
    r"\p{IsWhite_Space}*(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)\p{IsWhite_Space}*"
)
DECIMAL_NUMBER_PATTERN = r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?)"


def is_finite_sql(value: str) -> str:
    """Return a SQL predicate that is true for finite values, false for NaN and infinities, and null for null."""
    return f"abs({value}) < double('inf')"


def finite_or_null_sql(value: str) -> str:
    """Return SQL that replaces NaN and infinities with null, so they do not corrupt sums and maximums."""
    return f"if({is_finite_sql(value)}, {value}, NULL)"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {name: expr(finite_or_null_sql(f"`{name}`")) for name in double_cols}
    )


def parse_number(text: str, pattern: str = DECIMAL_NUMBER_PATTERN) -> Column:
    """Parse the entire string as a finite double, or return null. A plain cast would also accept '4d' and 'NaN'."""
    number = rf"try_cast(regexp_extract({text}, r'\A{pattern}\z') AS double)"
    return expr(f"nullif(nullif({number}, double('inf')), double('-inf'))")


def parse_whole_number(text: str) -> Column:
    """Parse the entire string as a bigint, or return null. Accepts counts exported as floats: '2100.0' or '2.1e3'."""
    as_double = parse_number(text)
    as_bigint = expr(
        rf"try_cast(regexp_extract({text}, r'\A([+-]?\d+)(?:\.0*)?\z') AS bigint)"
    )
    return coalesce(
        as_bigint, when(as_double == rint(as_double), as_double.try_cast("bigint"))
    )


def round_half_even(value: str, places: int = 2) -> Column:
    """Scale, round half to even and scale back, matching NumPy.

    Spark's ``round`` and ``bround`` use the decimal representation instead: they round 1.015 to 1.02; this gives 1.01.
    """
    return expr(f"rint(({value}) * 1e{places}) / 1e{places}")


def round_near_half_even(
    value: str, places: int = 2, tolerance: float = 1e-9
) -> Column:
    """Round like :func:`round_half_even`, but treat values within ``tolerance`` of a midpoint as ties.

    This keeps scores based on sums deterministic regardless of the order in which partitions are summed.
    """
    scaled = f"({value}) * 1e{places}"
    midpoint = f"(floor({scaled}) + 0.5D)"
    return expr(
        f"rint(if(abs({scaled} - {midpoint}) <= {tolerance * 10**places!r}D, {midpoint}, {scaled})) / 1e{places}"
    )


def format_one_decimal(value: str) -> Column:
    """Format to one decimal place, rounding the exact binary value: 4.55 gives '4.5' and 4.25 gives '4.2'.

    ``8x + 2x`` adds two exact terms, so its rounding error can be recovered and used to break apparent ties.
    """
    scaled = f"(8 * {value} + 2 * {value})"
    error = f"(2 * {value} - ({scaled} - 8 * {value}))"
    correction = f"if({scaled} - floor({scaled}) = 0.5D, sign({error}) / 4, 0)"
    return expr(f"format_string('%.1f', rint({scaled} + {correction}) / 10)")
