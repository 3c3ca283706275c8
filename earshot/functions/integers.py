"""Integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all bigint values."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )
