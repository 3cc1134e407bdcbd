"""Fuzz the text functions against Python reference implementations using randomly corrupted synthetic values."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from lendhouse.functions import dates, people, text
from tests.support import make_df


def generate_corrupted_texts(examples, count=4_000):
    rng = random.Random(6)
    for _ in range(count):
        characters = list(rng.choice(examples))
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randrange(2)] = rng.choice(
                [*"00112399 .-/:+eT\n\t٣", ""]
            )
        yield "".join(characters)


def integer(value):
    integer_part, point, fraction = value.strip(" ").partition(".")
    digits = integer_part.removeprefix("-")
    is_integer = (
        digits.isascii() and digits.isdigit() and (not point or set(fraction) == {"0"})
    )
    return (
        int(integer_part)
        if is_integer and -(2**63) <= int(integer_part) < 2**63
        else None
    )


def mixed_date(value):
    for separator, order in [
        ("-", "ymd"),
        ("/", "ymd"),
        (".", "dmy"),
        ("/", "dmy"),
        ("-", "dmy"),
        ("/", "mdy"),
    ]:
        parts = value.strip(" ").split(" ")[0].split(separator)
        patterns = ["[0-9]{4}" if field == "y" else "[0-9]{1,2}" for field in order]
        if len(parts) == 3 and all(map(re.fullmatch, patterns, parts)):
            try:
                return date(*[int(parts[order.index(field)]) for field in "ymd"])
            except ValueError:
                continue
    return None


def event_time(value):
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp if len(value) == 19 and str(timestamp) == value else None


def street(value):
    name, space, number = value.rpartition(" ")
    return (
        name.rstrip(" ") if space and number.isascii() and number.isdigit() else value
    )


@pytest.mark.parametrize(
    ("function", "model", "examples"),
    [
        (
            text.to_integer,
            integer,
            ["41.0", "-7", " 1987.00 ", str(2**63 - 1), str(-(2**63))],
        ),
        (
            dates.parse_mixed_date,
            mixed_date,
            ["29.2.2000", "12/25/1990", "3-4-0001", "1582-10-10 08:00", "2000/1/31"],
        ),
        (
            dates.parse_event_time,
            event_time,
            ["2024-02-29 23:59:59", "0001-01-01 00:00:00"],
        ),
        (people.clean_street, street, ["Am Markt 5", "Weg  12", "7 8"]),
    ],
)
def test_spark_parsing_matches_python_reference(spark, function, model, examples):
    values = set(generate_corrupted_texts(examples))
    df = make_df(spark, "value string", [(value,) for value in values])
    assert dict(df.select("value", function(col("value"))).collect()) == {
        value: model(value) for value in values
    }
