"""Text helpers: strict number parsing and message keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d*)?\z"


def plain_decimal(text: Column) -> Column:
    """The number written as a plain decimal, else null ('NaN', '1,5', 'abc'...)."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def edge_key(bucket: Column, p1: Column, p2: Column) -> Column:
    """Lower-case hex MD5 of bucket, p1 and p2 joined with no separator."""
    return F.md5(F.concat(bucket, p1, p2).cast("binary"))
