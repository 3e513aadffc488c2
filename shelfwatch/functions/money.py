"""Prices, price movements, run rates and the labels reports put on them.

Money is decimal throughout.  Rounding is exact half-up, done on integer cents
(or micro-seconds) so that no binary float is ever rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfwatch.schemas import MONEY, PERCENT

# Percentage bands shared by the bucket and magnitude labels (lower bounds, inclusive).
MINOR_BELOW = 5
MODERATE_BELOW = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def effective_price(sale: Column | str, listed: Column | str) -> Column:
    """The sale price when present (even zero or above list), else the listed price."""
    return F.coalesce(_col(sale), _col(listed))


def is_discounted(sale: Column | str, listed: Column | str) -> Column:
    """A sale price exists and is strictly below the listed price; never null."""
    return F.coalesce(_col(sale).isNotNull() & (_col(sale) < _col(listed)), F.lit(False))


def availability_group(availability: Column | str) -> Column:
    """in_stock is available, out_of_stock unavailable, anything else unknown."""
    a = F.lower(F.trim(_col(availability)))
    return F.when(a == "in_stock", F.lit("available")).when(a == "out_of_stock", F.lit("unavailable")).otherwise(F.lit("unknown"))


def absolute_difference(current: Column | str, previous: Column | str, money: DecimalType = MONEY) -> Column:
    """Unsigned difference of two money values."""
    return F.abs(_col(current) - _col(previous)).cast(money)


def percentage_difference(current: Column | str, previous: Column | str, percent: DecimalType = PERCENT) -> Column:
    """|current - previous| / previous * 100, exactly rounded half up to 2 places; null for a zero previous.

    Prices with more digits than MONEY need a wider ``percent``, and are then computed with wider numbers.
    """
    whole = "long" if percent == PERCENT else "decimal(38,0)"
    now, before = ((_col(price) * 100).cast(whole) for price in (current, previous))
    return _half_up_ratio(F.abs(now - before) * 100, before, 2, whole).cast(percent)


def _half_up_ratio(numerator: Column, denominator: Column, places: int, whole: str = "long") -> Column:
    """Integer numerator / denominator rounded half up (away from zero) to ``places``.

    Computed as floor((2*|n|*10^places + |d|) / (2*|d|)) on whole numbers of type ``whole``, so it is
    exact; null for a zero denominator.
    """
    scale = 10**places
    a, b = F.abs(numerator).cast(whole), F.abs(denominator).cast(whole)
    x = a * (2 * scale) + b
    y = F.when(b != 0, b * 2).otherwise(F.lit(1).cast(whole))
    units = ((x - x % y).cast("decimal(38,0)") / y.cast("decimal(38,0)")).cast(whole)
    signed = F.when((numerator < 0) != (denominator < 0), -units).otherwise(units)
    return F.when(b != 0, (signed.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal(38,{places})"))


def change_direction(current: Column | str, previous: Column | str) -> Column:
    cur, prev = _col(current), _col(previous)
    return F.when(cur > prev, F.lit("increase")).when(cur < prev, F.lit("decrease")).otherwise(F.lit("unchanged"))


def change_bucket(pct: Column | str) -> Column:
    p = _col(pct)
    return (
        F.when(p.isNull(), F.lit("unknown"))
        .when(p < MINOR_BELOW, F.lit("0-5%"))
        .when(p < MODERATE_BELOW, F.lit("5-15%"))
        .otherwise(F.lit("15%+"))
    )


def change_magnitude(pct: Column | str) -> Column:
    p = _col(pct)
    return (
        F.when(p.isNull(), F.lit("unknown"))
        .when(p < MINOR_BELOW, F.lit("minor"))
        .when(p < MODERATE_BELOW, F.lit("moderate"))
        .otherwise(F.lit("major"))
    )


def decimal_or_zero(c: Column | str) -> Column:
    """A lenient decimal for sorting and thresholds: null or malformed counts as 0."""
    return F.coalesce(_col(c).try_cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))


def duration_seconds(started: Column | str, finished: Column | str) -> Column:
    """Finish minus start in seconds, exactly rounded half up to 2 places; null while unfinished."""
    micros = F.unix_micros(_col(finished)) - F.unix_micros(_col(started))
    return _half_up_ratio(micros, F.lit(1_000_000), 2).cast("double")


def safe_ratio(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """numerator / denominator exactly rounded half up; null for a zero denominator."""
    return _half_up_ratio(_col(numerator), _col(denominator), places).cast("double")
