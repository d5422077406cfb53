"""Column expressions for exact monetary amounts, ratios and currency formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.zeroifnull(_to_column(amount)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return cast_to_total(F.sum(_to_column(amount)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two exact values as doubles, returning null if the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_mean(amount: str, count: str) -> Column:
    """Return the mean in whole cents, rounded half away from zero.

    Avoids ``avg``, whose intermediate rounding to six decimal places can cause a one-cent error.
    """
    return F.expr(f"round(try_divide(cast({amount} AS {TOTAL_TYPE}), {count}), 2)")


def format_dollars(amount: Column | str) -> Column:
    """Format an amount like ``$0.00`` or ``-$1,234.50``. Null becomes an empty string."""
    amount = _to_column(amount)
    prefix = F.when(amount < 0, "-$").otherwise("$")
    return F.coalesce(F.concat(prefix, F.format_number(F.abs(amount), 2)), F.lit(""))
