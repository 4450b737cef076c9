"""Lenient numeric parsing and exact rounding of means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, spaces around allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# A non-finite number written as a word, optionally quoted: NaN, Inf, Infinity in any case.
NON_FINITE_PATTERN = r'^\s*"?\s*[+-]?(?i:nan|inf|infinity)\s*"?\s*$'


def is_decimal_text(s: Column) -> Column:
    return s.rlike(DECIMAL_PATTERN)


def is_non_finite_text(s: Column) -> Column:
    return s.rlike(NON_FINITE_PATTERN)


def lenient_double(s: Column) -> Column:
    """JSON value text -> double: decimal numbers convert, anything else is NULL.

    The value is read from JSON as text, so both ``1.5`` and ``"1.5"`` arrive as
    ``1.5``; words and malformed numbers such as ``abc`` or ``1,5`` give NULL.
    Non-finite words give NaN or infinity so that callers can reject them.
    """
    parsed = F.trim(s).try_cast("double")
    return (F.when(is_decimal_text(s), parsed)
            .when(is_non_finite_text(s), F.regexp_replace(F.trim(s), '"', "").try_cast("double")))


def is_non_finite(v: Column) -> Column:
    """Whether a double is NaN or infinite."""
    return F.isnan(v) | (F.abs(v) == F.lit(float("inf")))


def exact_sums(v: Column) -> dict[str, Column]:
    """Aggregates that hold the exact decimal sum of a column's finite values; partial results merge exactly.

    Whole numbers and the fractions left over are summed apart, so neither large
    values nor late digits are lost. Values from 1e28 on are summed as doubles,
    which hold no digit after the point there anyway.
    """
    size = F.abs(v)
    whole = F.when(size < 1e28, v.try_cast("decimal(28,0)"))
    # Below 1e9 a double may need many decimal places, from there on at most seven.
    fraction = (F.when(size < 1e9, (v.try_cast("decimal(35,26)") - v.try_cast("decimal(10,0)")).cast("decimal(27,26)"))
                .when(size < 1e28, (v.try_cast("decimal(35,7)") - whole).cast("decimal(27,26)")))
    return {"whole_sum": F.sum(whole),
            "fraction_sum": F.sum(fraction),
            "huge_sum": F.sum(F.when((size >= 1e28) & ~is_non_finite(v), v))}


def exact_mean(n: Column, places: int) -> Column:
    """Mean of `n` finite values from the columns of `exact_sums`, rounded half away from zero to some places.

    Long division: the whole quotient first, then the places from its remainder.
    NULL if `n` is 0.
    """
    count = n.cast("decimal(20,0)")
    whole = F.coalesce(F.col("whole_sum"), F.lit(0).cast("decimal(38,0)"))
    fraction = F.coalesce(F.col("fraction_sum"), F.lit(0).cast("decimal(37,26)"))
    sign = F.when(whole + F.floor(fraction) < 0, F.lit(-1)).otherwise(F.lit(1)).cast("decimal(1,0)")
    fraction = (fraction * sign).cast("decimal(37,26)")
    carried = F.floor(fraction)
    total = (whole * sign).cast("decimal(38,0)") + carried
    rest = total % count
    quotient = ((total - rest) / count).cast("decimal(30,0)")
    double_unit = 2 * 10 ** places
    late = F.floor((fraction - carried).cast("decimal(27,26)") * F.lit(double_unit).cast("decimal(10,0)")).cast("bigint")
    # Adding half a unit rounds; what lies below `late` can't change a whole quotient.
    digits = F.floor((rest.cast("bigint") * F.lit(double_unit) + late + n).cast("decimal(20,0)") / (count * 2))
    exact = (quotient + digits.cast("decimal(12,0)") * F.lit(Decimal(1).scaleb(-places))) * sign
    plain = F.col("huge_sum") + (whole * sign).cast("double") * sign.cast("double")
    return F.when(n > 0, F.when(F.col("huge_sum").isNotNull(), plain / n).otherwise(exact.cast("double")))
