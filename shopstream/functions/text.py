"""Text helpers for raw feed lines: CSV fields, strict integers, codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed around fields and codes.
WHITE_SPACE = " \t\r\n"


def strip(c: Column | str) -> Column:
    """Surrounding white space removed."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def code(c: Column | str) -> Column:
    """A text code as the operators compare it: surrounding white space
    removed, case kept."""
    return strip(c)


def strict_integer(text: Column, spark_type: str = "bigint") -> Column:
    """Integer value of ``text`` when it is an optionally signed decimal
    integer that fits ``spark_type``; NULL otherwise."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(spark_type))


def csv_fields(line: Column | str) -> Column:
    """Comma-separated fields with no quoting, each trimmed."""
    return F.transform(F.split(col_(line), ",", -1), strip)


def field(fields: Column, index: int) -> Column:
    """Field by 0-based position; NULL when the line is short."""
    return F.get(fields, index)
