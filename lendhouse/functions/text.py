"""Parse strings into typed values and serialize them back. Invalid input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    rint,
    substring_index,
    translate,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, TimestampNTZType

# Sentinel strings that the source systems use for missing values.
MISSING_MARKERS = ("", "None", "nan", "NaN")

# Integers often arrive formatted as floats, such as 1987.0.
_INTEGER_PATTERN = r"\A *-?[0-9]+(\.0+)? *\z"


def is_missing(text: Column) -> Column:
    """Check whether the text is null or equals a missing-value marker after trimming."""
    return text.isNull() | trim(text).isin(*MISSING_MARKERS)


def clean_text(text: Column) -> Column:
    """Trim the text, or return null if it is missing. Marker substrings, like `nan` in `Ferdinand`, do not count."""
    return when(~is_missing(text), trim(text))


def to_integer(text: Column, integer_type: DataType | str = "bigint") -> Column:
    """Parse text such as `41` or `41.0` as an integer. Fractions, other notations and overflow yield null."""
    return when(
        text.rlike(_INTEGER_PATTERN),
        substring_index(text, ".", 1).try_cast(integer_type),
    )


def to_flag(text: Column) -> Column:
    """Parse the interlibrary flag. Return events carry `None`, which maps to false; unknown values yield null."""
    return when(text.contains("None") | text.contains("False"), False).when(
        text.contains("True"), True
    )


def to_wire_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to the message wire format: `True`, `2024-03-01 09:00:00`, `1987.0`, or `None` for null."""
    text = value.cast("string")
    if isinstance(data_type, BooleanType):
        text = when(value, "True").when(~value, "False")
    elif isinstance(data_type, TimestampNTZType):
        text = substring_index(text, ".", 1)
    elif isinstance(data_type, DoubleType):
        # A plain cast formats large whole numbers in scientific notation, which consumers cannot parse as ids.
        text = coalesce(
            when(value == rint(value), value.try_cast("decimal(38,1)").cast("string")),
            text,
        )
    return coalesce(text, lit("None"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
