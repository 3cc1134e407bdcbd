"""Parse the catalogue's author field into individual authors with given and family names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from lendhouse.functions.text import is_missing

# Lowercase particles that start a family name.
PARTICLES = (
    "af",
    "da",
    "de",
    "del",
    "della",
    "den",
    "der",
    "di",
    "dos",
    "du",
    "la",
    "le",
    "ten",
    "ter",
    "van",
    "vom",
    "von",
    "zu",
    "zum",
    "zur",
)

# Catalogue annotations for contributor roles and additional unnamed authors.
ROLES = ("Hrsg", "Hg", "Bearb", "Übers", "Ill", "Red", "Ed", "Eds")
ET_AL_PATTERNS = (r"u\. ?a\.", r"et al\.?", "und andere")

_ROLE = f"(?:{'|'.join(ROLES)})"
_ET_AL = f"(?:{'|'.join(ET_AL_PATTERNS)})"
_ANNOTATIONS = rf",? ?[(\[](?:(?iu:{_ROLE})\.?|{_ET_AL})[)\]]|,? (?:Hrsg\.|Hg\.|{_ET_AL})(?![^ ,;])"
_SUFFIX = r"(?:[JS]r\.?|jun\.|sen\.|II|III)"
_PARTICLE = f"(?:{'|'.join(PARTICLES)})"
_AUTHOR_SEPARATOR = r" ?[;/&] ?|(?<! von) (?:und|and) "
_SINGLE_NAME = rf"\A(?:{_PARTICLE} )*\S+(?: {_PARTICLE})*(?: {_SUFFIX})?\z"
_INITIALS = r"\A(?:\p{Lu}\.[ -]?)+\z"
_GIVEN_THEN_FAMILY = rf"\A(?:(.*?) )??({_PARTICLE} .+|\S+(?: {_SUFFIX})?)\z"


def split_author_names(inventory: DataFrame) -> DataFrame:
    """Explode each distinct author field into one row per author, with a 1-based `author_no`.

    Commas are ambiguous: `Beispiel, Ida` is one author, family name first, while `Ida Beispiel, Max Muster` is two.
    A name is treated as inverted if either side of the comma cannot be a full name. Otherwise, the family name is
    the last word, or starts at a particle such as `von`. A single word is a family name. A suffix such as `Jr.`
    ends the family name, with or without a comma. Annotations such as `(Hrsg.)` and `u.a.` are removed.
    """
    author_fields = (
        inventory.select("author").where(~is_missing(col("author"))).distinct()
    )
    normalized = trim(regexp_replace("author", r"(?U)\s+", " "))
    cleaned = regexp_replace(
        regexp_replace(normalized, _ANNOTATIONS, ""),
        rf" ?, ?(?={_SUFFIX}(?![^ ,;]))",
        " ",
    )
    names = flatten(transform(split(cleaned, _AUTHOR_SEPARATOR), _parse_author_list))
    return author_fields.select(
        "author", posexplode(names).alias("position", "name")
    ).select(
        "author",
        (col("position") + 1).alias("author_no"),
        "name.given_name",
        "name.family_name",
    )


def _parse_author_list(text: Column) -> Column:
    """Parse text whose only separators are commas into an array of author names."""
    parts = array_remove(split(text, " ?, ?"), "")
    before, after = get(parts, 0), get(parts, 1)
    is_inverted = (size(parts) == 2) & (
        before.rlike(_SINGLE_NAME) | after.rlike(_SINGLE_NAME) | after.rlike(_INITIALS)
    )
    return when(is_inverted, array(_parse_family_first(before, after))).otherwise(
        transform(parts, _parse_given_first)
    )


def _parse_given_first(name: Column) -> Column:
    return _name_struct(
        regexp_extract(name, _GIVEN_THEN_FAMILY, 1),
        regexp_extract(name, _GIVEN_THEN_FAMILY, 2),
    )


def _parse_family_first(family: Column, given: Column) -> Column:
    """Catalogues put the particle last, as in `Beispiel, Ida von`. It goes back to the family name."""
    trailing_pattern = rf"((?: {_PARTICLE})*)((?: {_SUFFIX})?)\z"
    particles, suffix = (
        regexp_extract(given, trailing_pattern, group) for group in (1, 2)
    )
    return _name_struct(
        regexp_replace(given, trailing_pattern, ""),
        trim(concat(particles, lit(" "), family, suffix)),
    )


def _name_struct(given: Column, family: Column) -> Column:
    return struct(
        when(given != "", given).alias("given_name"), family.alias("family_name")
    )
