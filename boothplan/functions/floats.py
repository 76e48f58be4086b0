"""Bit-exact operations on doubles, implemented with native Spark expressions that run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log2, rint, shiftleft, signum, when

from boothplan.functions import ColumnOrName

_FRACTION_BITS = 52
_MIN_EXPONENT = -1022
# Multiplying by this constant splits a double into two 26-bit halves (Veltkamp splitting).
_SPLITTER = float(2**27 + 1)
# 10^11 is the largest power of ten whose product with a 26-bit half is still exact.
_MAX_EXACT_DECIMALS = 11


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def _power_of_two(exponent: Column) -> Column:
    return F.pow(lit(2.0), exponent)


def double_to_ordinal(value: ColumnOrName) -> Column:
    """Map a finite double to its signed position in the ordered sequence of doubles. Both 0.0 and -0.0 map to 0."""
    magnitude = F.abs(value)
    nearest_exponent = rint(log2(magnitude))
    correction = (_power_of_two(nearest_exponent) > magnitude).cast("int")
    exponent = greatest(nearest_exponent - correction, lit(_MIN_EXPONENT)).cast(
        "bigint"
    )
    significand = (magnitude / _power_of_two(exponent - _FRACTION_BITS)).cast("bigint")
    unsigned_ordinal = shiftleft(exponent - _MIN_EXPONENT, _FRACTION_BITS) + significand
    return signum(value).cast("bigint") * unsigned_ordinal


def ulp_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distance between two finite doubles in ULPs: ``0.1 + 0.2`` and ``0.3`` are 1 ULP apart."""
    return F.abs(
        double_to_ordinal(left).cast("decimal(19,0)")
        - double_to_ordinal(right).cast("decimal(19,0)")
    )


def round_binary_exact(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round the exact binary value of a double half away from zero, as some data warehouses do.

    0.95 rounds to 0.9 because its double is slightly below 0.95; Spark's ``round`` uses the decimal
    representation and returns 1.0. When the scaled value is an exact tie, the rounding error of the
    multiplication (Dekker, 1971) determines the rounding direction.
    """
    if not 0 <= decimals <= _MAX_EXACT_DECIMALS:
        raise ValueError(f"decimals must be between 0 and {_MAX_EXACT_DECIMALS}")
    scale = float(10**decimals)
    magnitude = F.abs(value)
    scaled = magnitude * scale
    split_product = magnitude * _SPLITTER
    high = split_product - (split_product - magnitude)
    error = (high * scale - scaled) + (magnitude - high) * scale
    nearest = rint(scaled)
    is_tie = F.abs(scaled - nearest) == 0.5
    rounded = when(is_tie, scaled + when(error < 0, -0.5).otherwise(0.5)).otherwise(
        nearest
    )
    return signum(value) * rounded / scale
