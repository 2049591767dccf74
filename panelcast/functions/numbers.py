"""Lenient number parsing and NumPy-style rounding.

ANSI casts raise on junk, and ``try_cast`` accepts spellings the data rules reject
(``'NaN'`` passes ``>= 0``, ``'1d'`` reads as 1.0).  So every parse is guarded by a
pattern first and then cast; anything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.text import strip

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A number as JSON writes it.
JSON_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A plain integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else NULL."""
    s = strip(_col(c))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_json_number(c: Column | str) -> Column:
    """Text of a JSON number, exponents included, as a double; anything else is NULL."""
    s = strip(_col(c))
    return F.when(s.rlike(JSON_NUMBER_PATTERN), s.try_cast("double"))


def parse_decimal_comma(c: Column | str) -> Column:
    """Like :func:`parse_decimal`, but a decimal comma is read as a point (coordinates)."""
    s = F.regexp_replace(strip(_col(c)), ",", ".")
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Trimmed text as an int when it is a plain integer that fits, else NULL."""
    s = strip(_col(c))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def numeric_code(c: Column | str) -> Column:
    """A code written as a number in any spelling ('8', '08', '8.0') as an int, else NULL.

    Codes with a non-zero fraction are not codes and give NULL.
    """
    d = parse_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round like NumPy: scale, round half to even with ``rint``, scale back."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def ratio_half_even(num: Column, den: Column) -> Column:
    """num / den rounded to an integer with ties to even, in exact integer arithmetic.

    For non-negative ``num`` and positive ``den`` (NULL when ``den`` is 0 or NULL).
    Float division would decide ties by representation error instead.
    """
    num, den = num.cast("long"), den.cast("long")
    rem = F.pmod(num, den)
    q0 = ((num - rem) / den).cast("long")
    twice = rem * 2
    up = (F.when(twice > den, F.lit(1)).when(twice == den, F.pmod(q0, F.lit(2)))
          .otherwise(F.lit(0)))
    return F.when(den > 0, q0 + up)


def percent_half_even(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half-even to ``digits`` places, exactly (counts)."""
    scale = 10 ** digits
    return ratio_half_even(part.cast("long") * (100 * scale), whole) / F.lit(float(scale))


def mean_half_even(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: mean rounded half-even to ``digits`` places, ties decided exactly.

    Values with up to 10 decimals below 1e12 are summed as decimals.  If a group has any
    other value, its mean is a double and rounded as such.
    """
    v = _col(c).cast("double")
    exact = v.try_cast("decimal(22,10)")
    exact = F.when(exact.cast("double") == v, exact)
    n = F.count(v)
    total = F.sum(exact) * F.lit(10 ** digits).cast("decimal(3,0)")
    whole = F.floor(total / n).cast("decimal(20,0)")
    twice = (total - whole * n.cast("decimal(16,0)")) * 2
    up = F.when(twice > n, 1).when(twice == n, F.pmod(whole, F.lit(2)).cast("int")).otherwise(0)
    return F.when(F.count(exact) == n, (whole + up).cast("double") / F.lit(float(10 ** digits))) \
        .otherwise(round_half_even(F.avg(v), digits))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (no ANSI error)."""
    return F.try_divide(num, den)
