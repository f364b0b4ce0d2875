"""Integer parsing and exact decimal means."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.text import full_match

MEAN_DECIMALS = 9
MEAN_TYPE = f"decimal(38,{MEAN_DECIMALS})"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits, with an optional sign and surrounding spaces, as a 64-bit integer; return null if invalid."""
    return F.when(
        full_match(text, " *[+-]?[0-9]+ *"), as_column(text).try_cast("bigint")
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a decimal or integer total by a count, rounding half away from zero to nine decimal places.

    Return null if the count is 0. A decimal quotient is rounded to its own scale and would be rounded again by a
    cast, which can change the last digit. Long division on the remainder avoids this double rounding.
    """
    total = as_column(total)
    count = F.nullif(as_column(count), F.lit(0))
    remainder = F.abs(total % count)
    scaled_fraction = integer_divide(
        remainder * Decimal(2 * 10**MEAN_DECIMALS) + count, 2 * count
    )
    fraction = F.when(total < 0, -scaled_fraction).otherwise(scaled_fraction) * F.lit(
        Decimal(1).scaleb(-MEAN_DECIMALS)
    )
    return (integer_divide(total, count) + fraction).cast(MEAN_TYPE)
