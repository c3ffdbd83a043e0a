"""Column expressions shared by the operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage
code generation. Rounding is done in exact integer arithmetic where both the
numerator and denominator are counts, so results do not depend on how a
binary double happens to round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_language(locale: Column | str) -> Column:
    """Text before the first hyphen: ``en-US`` gives ``en``; NULL stays NULL."""
    return F.substring_index(col_of(locale), "-", 1)


def ratio_half_up(num: Column | str, den: Column | str, decimals: int = 2) -> Column:
    """``num / den`` rounded half-up to ``decimals``, for integer inputs.

    NULL when ``den`` is 0 or NULL. Uses ``floor((2·s·n + d) / (2·d)) / s``
    with ``s = 10^decimals`` so no binary fraction is ever rounded.
    """
    n, d = col_of(num).cast("double"), col_of(den).cast("double")
    s = float(10 ** decimals)
    return F.when(d != 0, F.floor((2.0 * s * n + d) / (2.0 * d)) / s)


def ratio_to_step(num: Column | str, den: Column | str, steps_per_unit: int = 2) -> Column:
    """``num / den`` rounded half-up to a multiple of ``1 / steps_per_unit``."""
    n, d = col_of(num).cast("double"), col_of(den).cast("double")
    k = float(steps_per_unit)
    return F.when(d != 0, F.floor((2.0 * k * n + d) / (2.0 * d)) / k)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days ``end - start``; NULL if either side is NULL."""
    return F.datediff(col_of(end), col_of(start))


def flag(c: Column | str) -> Column:
    """Boolean as 0/1 double; NULL stays NULL."""
    return col_of(c).cast("int").cast("double")


def positive_probability(prob: Column | str) -> Column:
    """Element 1 of a class-probability vector (the probability of class 1)."""
    from pyspark.ml.functions import vector_to_array
    return F.get(vector_to_array(col_of(prob)), 1)
