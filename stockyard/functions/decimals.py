"""Exact decimal arithmetic for monetary amounts and quantities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockyard.functions.columns import ColumnOrName, to_column

TOTAL_TYPE = DecimalType(38, 4)

_QUOTIENT_SCALE = 6


def total(value: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or null if there are none."""
    return F.sum(value).cast(TOTAL_TYPE)


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(to_column(value).cast(TOTAL_TYPE), F.lit(0).cast(TOTAL_TYPE))


def sum_or_zero(value: ColumnOrName) -> Column:
    return coalesce_zero(F.sum(value))


def divide(
    dividend: ColumnOrName, divisor: ColumnOrName, result_type: DecimalType
) -> Column:
    """Divide and round once, half away from zero, to the scale of `result_type`. Return null for a zero divisor.

    Spark rounds the quotient of high-precision decimals to six places, and rounding again can change the last digit.
    To avoid double rounding, shift the decimal point so the last required digit is the sixth, then shift it back.
    """
    dividend = to_column(dividend).cast(TOTAL_TYPE)
    divisor = to_column(divisor).cast(TOTAL_TYPE)
    shift = result_type.scale - _QUOTIENT_SCALE
    if shift > 0:
        quotient = F.try_divide(dividend * 10**shift, divisor)
        narrowed_quotient = quotient.cast(
            DecimalType(result_type.precision, _QUOTIENT_SCALE)
        )
        return (narrowed_quotient * F.lit(Decimal(1).scaleb(-shift))).cast(result_type)
    if shift < 0:
        return (F.try_divide(dividend, divisor * 10**-shift) * 10**-shift).cast(
            result_type
        )
    return F.try_divide(dividend, divisor).cast(result_type)


def mean(value: ColumnOrName, result_type: DecimalType) -> Column:
    """Return the unweighted mean of the non-null values, rounded once."""
    return divide(F.sum(value), F.count(value), result_type)
