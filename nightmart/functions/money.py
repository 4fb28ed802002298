"""Exact monetary arithmetic. Dollar amounts are stored as doubles but computed as decimals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

_MAX_AMOUNT = 9e25


def to_money_decimal(column: str) -> Column:
    """Convert a dollar amount from a double to a decimal with scale 6.

    Casting a double to a decimal round-trips through a string. Below a billion dollars, scaling to
    integer micros gives the same value in half the time. Amounts that would overflow the decimal
    are clamped, so they do not fail the job for other clients and the total is still an outlier.
    """
    clamped = f"signum({column}) * least(abs({column}), {_MAX_AMOUNT})"
    return expr(f"""if(abs({column}) < 1e9,
               CAST(rint({column} * 1e6) AS BIGINT) * 0.000001,
               CAST({clamped} AS DECIMAL(32, 6)))""")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns back to double, the type used for storage."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def rounded_ratio(numerator: str, denominator: str, decimal_places: int) -> Column:
    """Divide two decimal or integer expressions with exact half-away-from-zero rounding.

    Returns null if either operand is null or the denominator is 0. Decimal division would cause
    double rounding, so the quotient is truncated one digit past `decimal_places` and then rounded.
    Values too large for this use floating-point division, as a double cannot hold their decimal
    places anyway.
    """
    scale = 10 ** (decimal_places + 1)
    approx_quotient = f"try_divide(double({numerator}), double({denominator}))"
    return expr(f"""if(abs({approx_quotient}) < 1e18 / {scale}
                   AND greatest(abs(double({numerator})), abs(double({denominator}))) < 1e31 / {scale},
               round(CAST({numerator} AS DECIMAL(38, 6)) * {scale}
                     div nullif(CAST({denominator} AS DECIMAL(38, 6)), 0), -1) / {scale},
               {approx_quotient})""")


def ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, without rounding. Null if an operand is null or the denominator is 0."""
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )
