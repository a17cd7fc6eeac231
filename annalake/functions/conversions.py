"""Strict type conversions for document values. Values that do not match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_real_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double; a plain cast would also accept 'NaN', ' 1' and '1d'."""
    number = text.try_cast("double")
    is_decimal = text.rlike(r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z")
    return F.when(is_decimal & (F.abs(number) < float("inf")), number)


def to_flag(text: Column) -> Column:
    """Parse exactly 'true' or 'false' as a boolean; a plain cast would also accept 'yes' and '0'."""
    return F.when(text.isin("true", "false"), text == "true")


def to_integer(value: Column) -> Column:
    """Cast a variant to long if it holds a 64-bit JSON integer."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def two_decimals(number: Column) -> Column:
    """Round a double to two decimal places by its binary value, so 1.005 (stored as 1.00499...) becomes 1.0."""
    return F.round(number * 100) / 100
