"""Column expressions shared by the operators.

All helpers return Spark ``Column`` objects so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the source systems use for "no value"; read as null at the edges.
NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"]

# Exact shapes accepted for sale times and registration days.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number: optional sign, digits, optional point and digits, optional exponent.
PLAIN_NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Unicode spaces, tabs, newlines)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def capitalize_first(c: Column | str) -> Column:
    """First character upper-case, the rest lower-case (unlike ``initcap``, which works per word)."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def null_tokens_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_sale_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; any other text or an impossible time gives null."""
    c = col_of(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def parse_day(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to DATE; any other text or an impossible date gives null."""
    c = col_of(c)
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def parse_plain_number(c: Column | str) -> Column:
    """Read trimmed text as a plain decimal number; currency signs, decimal commas and tokens give null."""
    t = strip_space(c)
    return F.when(t.rlike(PLAIN_NUMBER_SHAPE), t.try_cast("double"))


def safe_div(a: Column, b: Column) -> Column:
    """``a / b``, or 0 when ``b`` is 0 or null (the dashboard convention)."""
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def div_or_null(a: Column, b: Column) -> Column:
    """``a / b`` as double, null when ``b`` is 0 or null (never an error under ANSI mode)."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def round2(c: Column) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(c, 2)


def pct(part: Column, whole: Column) -> Column:
    return div_or_null(part * F.lit(100.0), whole)


def sale_month(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp."""
    return F.trunc(F.to_date(col_of(ts)), "month")
