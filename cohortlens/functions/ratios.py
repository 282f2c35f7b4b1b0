"""Exact, null-safe rounded quotients.

Doubles round some ties the wrong way (201/200 to two places, for instance), so both operands
are cast to a decimal whose quotient keeps 18 fractional digits, divided with ``try_divide``
(a zero divisor gives NULL instead of an error under ANSI mode) and rounded half away from zero
before the final cast to DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands up to 10**18 keep every digit; the quotient of two decimal(20,2) values has scale 18.
_OPERAND = "decimal(20,2)"


def ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals, as DOUBLE.

    NULL when either side is NULL or the denominator is zero.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.round(F.try_divide(n.cast(_OPERAND), d.cast(_OPERAND)), places).cast("double")
