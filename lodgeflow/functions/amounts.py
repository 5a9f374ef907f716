"""Parse amounts from text, and round means and percentages without floating-point error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.schema import AMOUNT, WRAPPED_AMOUNT

_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"^ *+{_DECIMAL_PATTERN} *+\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"^ *+{_DECIMAL_PATTERN}[eE][+-]?\d++ *+\z"


def parse_amount_sql(text: str) -> str:
    """Build SQL that parses the SQL expression ``text`` as an amount, rounded half-up to cents.

    Surrounding spaces, a sign and an exponent are allowed. Anything else (``NaN``, ``1,250.00``,
    words) and magnitudes of 10^16 or more return null. Scientific notation is range-checked as a
    double first, because rescaling a decimal such as ``1E-999999999`` would stall the task.
    """
    as_decimal = f"try_cast({text} AS {AMOUNT.simpleString()})"
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {as_decimal}
        WHEN {text} RLIKE r'{_SCIENTIFIC_NUMBER_PATTERN}'
            THEN CASE WHEN {magnitude} < 1e-3 THEN 0 WHEN {magnitude} < 1e17 THEN {as_decimal} END
    END"""


def unwrap_amount(col_name: str) -> Column:
    """The amount in the ``$numberDecimal`` wrapper column ``name``; null if unreadable."""
    return F.expr(parse_amount_sql(f"`{col_name}`.`$numberDecimal`"))


def unwrap_amounts(df: DataFrame) -> DataFrame:
    """Decode every top-level wrapped amount column in ``df``."""
    wrapped_cols = [
        field.name for field in df.schema if field.dataType == WRAPPED_AMOUNT
    ]
    return (
        df.withColumns({name: unwrap_amount(name) for name in wrapped_cols})
        if wrapped_cols
        else df
    )


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, rounding half-up to two decimals; null if the denominator is 0.

    The numerator has at most two decimal places and the denominator is a count. Integer division
    ensures the result is rounded only once, regardless of group size.
    """
    dividend = f"CAST({numerator} AS decimal(32,2))"
    hundredths = (
        f"(200 * abs({dividend}) + ({denominator})) DIV nullif(2 * ({denominator}), 0)"
    )
    return F.expr(f"CAST(IF({dividend} < 0, -0.01, 0.01) * ({hundredths}) AS double)")


def rounded_mean(value: str) -> Column:
    """Aggregate non-null values to their exact mean, rounded half-up to two decimals."""
    return rounded_ratio(f"sum({value})", f"count({value})")


def percent(count: str, total: str) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half-up to two decimals."""
    return rounded_ratio(f"100L * ({count})", total)
