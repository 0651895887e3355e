"""Numeric expressions: strict decimal parsing, fixed-point rounding and display text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal number text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Veltkamp's splitting constant for doubles, 2^27 + 1.
_SPLITTER = 134217729.0


def decimal_number(text: Column) -> Column:
    """Decimal number text to double; anything else ('', 'n/a', '1,250.00') gives null."""
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text).try_cast("double")


def _floor(x: Column) -> Column:
    """The largest whole double up to ``x``; ``floor`` would stop at the range of a long."""
    whole = x - x % F.lit(1.0)
    return F.when(whole > x, whole - F.lit(1.0)).otherwise(whole)


def half_up_decimal(x: Column, places: int, precision: int = 18) -> Column:
    """``floor(x * 10^places + 0.5) / 10^places`` as ``decimal(precision, places)``.

    The rounding is on the double value, the same in every engine; null stays null.
    """
    scaled = _floor(x * F.lit(float(10 ** places)) + F.lit(0.5)).cast(DecimalType(38, 0))
    return (scaled / F.lit(10 ** places).cast(DecimalType(38, 0))).cast(DecimalType(precision, places))


def _exact_scaled_parts(a: Column, b: float) -> tuple[Column, Column]:
    """``a * b`` as a rounded product and its exact error (Dekker's two-product)."""
    p = a * F.lit(b)
    c = a * F.lit(_SPLITTER)
    a_hi = c - (c - a)
    a_lo = a - a_hi
    cb = b * _SPLITTER
    b_hi = cb - (cb - b)
    b_lo = b - b_hi
    err = ((a_hi * F.lit(b_hi) - p) + a_hi * F.lit(b_lo) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    return p, err


def fixed_text(x: Column, places: int) -> Column:
    """A double written with ``places`` decimals, rounded half up on its exact binary value.

    ``1.005`` is stored as 1.00499999... and gives ``1.00``; ``0.125`` is exact and
    gives ``0.13``. Negative numbers get a leading '-'. The product ``|x| * 10^places``
    is split into its rounded value and exact error, so the half-way test is exact.
    """
    a = F.abs(x)
    p, err = _exact_scaled_parts(a, float(10 ** places))
    whole = _floor(p)
    frac = p - whole
    up = ((frac - F.lit(0.5)) + err) >= F.lit(0.0)
    units = (whole.cast(DecimalType(37, 0)) + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast(DecimalType(38, 0))
    if places:
        digits = (units / F.lit(10 ** places).cast(DecimalType(38, 0))).cast(DecimalType(38, places))
    else:
        digits = units
    sign = F.when(x < F.lit(0.0), F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull(), F.concat(sign, digits.cast("string")))


def change_pct(open_: Column, close: Column) -> Column:
    """Change within a bar in percent, ``(close - open) / open * 100``; 0 when open is 0."""
    return F.when(open_ != F.lit(0.0), (close - open_) / open_ * F.lit(100.0)).otherwise(F.lit(0.0))


def is_up(open_: Column, close: Column) -> Column:
    """Direction of a bar; a flat bar counts as up."""
    return close >= open_
