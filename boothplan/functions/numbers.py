"""Numeric parsing, and deterministic rounding that does not depend on partitioning.

To keep results deterministic, means are carried as an integer sum and a count, and divided once using integer
arithmetic. One-decimal indices are represented as integer tenths for the same reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    call_function,
    lit,
    nullif,
    regexp_substr,
    replace,
    rint,
    struct,
    when,
)

from boothplan.functions import ColumnOrName, as_column
from boothplan.functions.text import full_match, trim_unicode

# A plain decimal number in ASCII digits whose integer part fits in a bigint.
NUMBER_PATTERN = r"[+-]?[0-9]{1,18}(?:\.[0-9]+)?"

# Boolean representations used in sheets (case-insensitive).
TRUE_PATTERN = r"(?i)true|1|1\.0"
FALSE_PATTERN = r"(?i)false|0|0\.0"

WIDE_INTEGER = "decimal(38,0)"

# A remainder below this limit can be multiplied by 10^6 without overflowing a bigint.
_MAX_BIGINT_DIVISOR = 9 * 10**12


def _clean_number_text(text: ColumnOrName) -> Column:
    return trim_unicode(replace(replace(text, lit(",")), lit("，")))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a number with optional thousands separators to a bigint, rounding half away from zero. Null if invalid."""
    numeric_text = _clean_number_text(text)
    return (
        when(full_match(numeric_text, NUMBER_PATTERN), numeric_text)
        .cast("decimal(19,0)")
        .cast("bigint")
    )


def parse_double(text: ColumnOrName) -> Column:
    """Parse a floating-point number with optional thousands separators. Null if invalid."""
    return _clean_number_text(text).try_cast("double")


def parse_quantity(text: ColumnOrName) -> Column:
    """Extract the leading number from text such as ``33,922㎡``, ``3名`` or ``3～4``. Null if there is none."""
    return regexp_substr(_clean_number_text(text), lit(rf"\A{NUMBER_PATTERN}")).cast(
        "double"
    )


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse a boolean in any supported representation. Null if invalid."""
    trimmed = trim_unicode(text)
    return when(full_match(trimmed, TRUE_PATTERN), True).when(
        full_match(trimmed, FALSE_PATTERN), False
    )


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, divisor)


def _remainder(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    return call_function("mod", dividend, divisor)


def divide_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the divisor is 0. A null dividend stays null."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return when(divisor == 0, dividend * 0).otherwise(dividend / divisor)


def divide_half_away(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers exactly, rounding half away from zero: 407 / 22 gives 19."""
    return integer_divide(dividend, divisor) + integer_divide(
        _remainder(dividend, divisor) * 2, divisor
    )


def divide_half_even(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers exactly, rounding half to even. Null if the divisor is 0."""
    divisor = nullif(divisor, lit(0))
    quotient = integer_divide(dividend, divisor)
    is_tie = F.abs(_remainder(dividend, divisor)) * 2 == F.abs(divisor)
    return when(is_tie & (quotient % 2 == 0), quotient).otherwise(
        divide_half_away(dividend, divisor)
    )


def long_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as an array of its integer part and four 18-digit fractional groups, using long division.

    Distinct fractions with divisors below 10^36 differ by more than 10^-72, so these arrays are exact sort keys
    and are equal only for equal fractions, which doubles cannot guarantee.
    """
    bigint_dividend, bigint_divisor = (
        as_column(operand).try_cast("bigint") for operand in (dividend, divisor)
    )
    fits_bigint = bigint_dividend.isNotNull() & bigint_divisor.between(
        -_MAX_BIGINT_DIVISOR, _MAX_BIGINT_DIVISOR
    )
    return when(
        fits_bigint, _long_divide_bigint(bigint_dividend, bigint_divisor)
    ).otherwise(_long_divide_decimal(dividend, divisor))


def _long_divide_bigint(dividend: Column, divisor: Column) -> Column:
    """Run long division on bigints, six digits at a time. This fast path avoids much slower decimal division."""
    million = lit(10**6)
    groups = [integer_divide(dividend, divisor)]
    shifted = dividend
    for _ in range(4):
        group = lit(0)
        for _ in range(3):
            shifted = shifted % divisor * million
            group = group * million + integer_divide(shifted, divisor)
        groups.append(group)
    return array(*groups)


def _long_divide_decimal(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Run long division on decimals. Each group takes one step, or 18 single-digit steps if that would overflow."""
    multipliers = when(F.abs(divisor) < 1e19, array(lit(10**18))).otherwise(
        array_repeat(lit(10), 18)
    )

    def make_state(digits: Column, shifted: Column) -> Column:
        return struct(
            digits.alias("digits"),
            _remainder(shifted, divisor).cast(WIDE_INTEGER).alias("rest"),
        )

    def divide_step(acc: Column, multiplier: Column) -> Column:
        return make_state(
            acc.digits * multiplier + integer_divide(acc.rest * multiplier, divisor),
            acc.rest * multiplier,
        )

    def add_group(acc: Column, _: Column) -> Column:
        def append_digits(group: Column) -> Column:
            return group.withField("digits", array_append(acc.digits, group.digits))

        return aggregate(
            multipliers,
            acc.withField("digits", lit(0).cast("bigint")),
            divide_step,
            append_digits,
        )

    initial_state = make_state(
        array(integer_divide(dividend, divisor)), as_column(dividend)
    )
    return aggregate(array_repeat(lit(0), 4), initial_state, add_group).digits


def to_tenths(index: ColumnOrName) -> Column:
    """Convert a one-decimal value to integer tenths."""
    return rint(as_column(index) * 10).cast("bigint")


def mean_of_tenths(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute a mean from a sum in tenths and a count, rounded half away from zero to one decimal."""
    return divide_half_away(total, count) / 10


def scale_by_index(value: ColumnOrName, index: ColumnOrName) -> Column:
    """Multiply an integer by a one-decimal index exactly, rounding half away from zero."""
    ten, tenths = lit(10), to_tenths(index)
    # Scale the tens and ones separately, so that intermediate values overflow only if the result does.
    return integer_divide(value, ten) * tenths + divide_half_away(
        _remainder(value, ten) * tenths, ten
    )
