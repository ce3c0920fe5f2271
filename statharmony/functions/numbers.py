"""Number parsing for value cells and unit multipliers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statharmony.functions.text import _col, trim_ws

# A decimal number with optional sign, fraction and exponent, over the whole text.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Optional spaces, a number with dots or commas and an optional exponent, one or
# more of space, '_' or '-', then the base unit.
UNIT_PREFIX_PATTERN = r"^(\s*[0-9][0-9.,]*(?:[eE][+-]?[0-9]+)?)[ _-]+(.+)$"

# The strict form the audit accepts: digits, optionally '.' and digits.
PLAIN_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def finite_or_null(c) -> Column:
    """NaN and infinities become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def to_number(c) -> Column:
    """Parse value text into a double.

    White space is trimmed; a decimal number with optional sign, fraction and
    exponent parses. Anything else (blank, '..', '1,234', '12 345', 'NaN',
    infinity, overflow) gives NULL.
    """
    return finite_or_null(number_or_null(c))


def number_or_null(c) -> Column:
    """As :func:`to_number`, but an overflow gives an infinity."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def split_unit_prefix(c) -> Column:
    """Split a numeric multiplier off the front of a unit.

    Returns ``struct(prefix double, base_unit string)``. Commas are deleted from
    the number; it is a prefix only when it parses, is finite and is not 1.
    Otherwise the prefix is 1 and the base unit is the whole text. NULL gives
    prefix 1 and a NULL base unit. ``'1,000 head'`` gives (1000, 'head'),
    ``'1.000 t'`` gives (1, '1.000 t') and ``'1,5 kg'`` gives (15, 'kg').
    """
    c = _col(c)
    matched = c.rlike(UNIT_PREFIX_PATTERN)
    number_text = F.replace(trim_ws(F.regexp_extract(c, UNIT_PREFIX_PATTERN, 1)), F.lit(","), F.lit(""))
    number = finite_or_null(
        F.when(number_text.rlike(NUMBER_PATTERN), number_text.try_cast("double"))
    )
    use = matched & number.isNotNull() & (number != F.lit(1.0))
    use = F.coalesce(use, F.lit(False))
    return F.struct(
        F.when(use, number).otherwise(F.lit(1.0)).alias("prefix"),
        F.when(use, F.regexp_extract(c, UNIT_PREFIX_PATTERN, 2)).otherwise(c).alias("base_unit"),
    )


#: Fractions are added up as whole numbers of this part of one.
SMALLEST_PART = 2.0 ** 90
#: Larger numbers, and those that are not finite, are added up as they come.
LARGEST_EXACT = 1e27


def exact_sum(column: str) -> Column:
    """The sum of a double column, the same to the last bit in whatever order
    and parts the rows are added. Whole numbers and fractions are added up as
    decimals, which lose nothing; NULL is skipped, and no value gives NULL."""
    value = F.col(column)
    whole = F.rint(value)
    wholes = F.try_sum(whole.try_cast("decimal(38,0)"))
    parts = F.try_sum(((value - whole) * SMALLEST_PART).try_cast("decimal(38,0)"))
    exact = F.when(F.max(F.abs(value)) < LARGEST_EXACT, wholes.cast("double") + parts.cast("double") / SMALLEST_PART)
    return F.when(F.count(value) == 1, F.max(value)).otherwise(F.coalesce(exact, F.sum(value)))
