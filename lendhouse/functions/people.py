"""Normalization of salutations, gender and postal addresses. Expects input already trimmed by `clean_text`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from lendhouse.functions.text import to_integer

# Map abbreviations entered at the circulation desk to their canonical warehouse values.
SALUTATIONS = {"Fr.": "Frau", "Hr.": "Herr"}
GENDERS = {"w": "Weiblich", "W": "Weiblich", "m": "Männlich", "M": "Männlich"}

POSTCODE_LENGTH = 5

_TRAILING_NUMBER_PATTERN = r"(?<! ) ++([0-9]+)\z"


def normalize_salutation(salutation: Column) -> Column:
    """Expand `Fr.` and `Hr.`, including within longer values such as `Fr. Dr.`."""
    for abbreviation, full_form in SALUTATIONS.items():
        salutation = replace(salutation, lit(abbreviation), lit(full_form))
    return salutation


def normalize_gender(gender: Column) -> Column:
    """Expand single-letter gender codes and leave other values unchanged."""
    return coalesce(
        *[when(gender == code, full_form) for code, full_form in GENDERS.items()],
        gender
    )


def pad_postcode(postcode: Column) -> Column:
    """Left-pad the postcode to restore leading zeros dropped by spreadsheets. Longer values are not truncated."""
    return when(
        length(postcode) < POSTCODE_LENGTH, lpad(postcode, POSTCODE_LENGTH, "0")
    ).otherwise(postcode)


def postal_region(postcode: Column) -> Column:
    """Return the top-level postal region, which is the postcode's first character."""
    return left(postcode, lit(1))


def clean_street(street: Column, first_token: bool = False) -> Column:
    """Strip a trailing number from the street: `Am Markt 5` becomes `Am Markt`, while `Ringweg 12a` is unchanged.

    `first_token` keeps only the first word, to match tables whose street names were truncated that way.
    """
    return (
        substring_index(street, " ", 1)
        if first_token
        else regexp_replace(street, _TRAILING_NUMBER_PATTERN, "")
    )


def fill_house_number(house_number: Column, street: Column) -> Column:
    """Parse the house number as an integer, using the street's trailing number only if `house_number` is null."""
    return to_integer(
        coalesce(house_number, regexp_extract(street, _TRAILING_NUMBER_PATTERN, 1)),
        "int",
    )
