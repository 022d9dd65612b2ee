"""Rounding and number display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, exact ties to even.

    Computed as ``rint(x * 10^digits) / 10^digits`` so that it stays a plain double
    expression; ``round`` would send ties away from zero.
    """
    scale = float(10 ** digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_up(x: Column, digits: int) -> Column:
    """Round half away from zero, the convention for displayed figures."""
    return F.round(x.cast("double"), digits)


def fixed(x: Column, digits: int) -> Column:
    """Text of a number with a fixed count of decimals, rounded half away from zero.

    Rounding happens before formatting so that the printed digits do not depend on the
    formatter's own tie rule; a negative zero prints as ``0``.
    """
    rounded = F.round(x.cast("double"), digits)
    text = F.format_string(f"%.{digits}f", rounded)
    zero = F.format_string(f"%.{digits}f", F.lit(0.0))
    return F.when(rounded == 0, zero).otherwise(text)
