"""Numeric expressions: null handling, log scaling, deterministic sampling and approximate comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-6

_MANTISSA_BITS = 53


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls with 0, preserving the column's type."""
    return F.coalesce(column, F.lit(0))


def finite_or_zero(name: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.expr(f"if(abs({name}) < double('infinity'), {name}, 0D)")


def signed_log1p(name: str) -> Column:
    """Apply a sign-preserving log1p transform to compress heavy tails on both sides of zero."""
    return F.signum(name) * F.log1p(F.abs(name))


def uniform_draw(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1), independent of row order and task retries."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def differs(expected: Column, actual: Column, tolerance: float = TOLERANCE) -> Column:
    """Return whether exactly one side is null or the difference exceeds the tolerance.

    The tolerance is relative when ``abs(expected) > 1`` and absolute otherwise.
    """
    exceeds_tolerance = F.abs(expected - actual) > tolerance * F.greatest(
        F.abs(expected), F.lit(1.0)
    )
    return F.coalesce(exceeds_tolerance, F.isnull(expected) != F.isnull(actual))


def nulls_last(column: Column | str) -> list[Column | str]:
    """Return ascending sort keys that place nulls last."""
    return [F.isnull(column), column]
