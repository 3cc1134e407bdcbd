"""Exact integer arithmetic that avoids the floating-point conversion of `/`."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero. Supports integers and intervals."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of `dividend / divisor`. The dividend must be non-negative."""
    return truncating_div(dividend + (divisor - 1), divisor)
