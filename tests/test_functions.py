from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from lendhouse import schemas
from lendhouse.functions import dates, people, text
from lendhouse.operators.cleansing import clean_customers
from lendhouse.operators.tables import conform_to_schema
from lendhouse.plans.exports import Exports
from tests.support import to_multiset, make_df, settings

# The malformed values are synthetic test data.
TEXT_CASES = {
    "integer": (
        text.to_integer,
        {" 184": 184, "41.00": 41, "-551.0": -551, "007": 7, str(2**63 - 1): 2**63 - 1}
        | dict.fromkeys(
            [
                "abc",
                "12.5",
                "1e3",
                "+5",
                "5\n",
                "\t5",
                "٣",
                " nan",
                "",
                str(2**63),
                None,
            ]
        ),
    ),
    "small integer": (
        partial(text.to_integer, integer_type="int"),
        {"-2147483648": -(2**31), "2147483648": None},
    ),
    "flag": (
        text.to_flag,
        {
            " True": True,
            "False": False,
            "None": False,
            "True/False": False,
            "true": None,
        },
    ),
    "missing": (
        text.clean_text,
        {" Ida ": "Ida", "Ferdinand": "Ferdinand", "NAN": "NAN", "\t": "\t"}
        | dict.fromkeys([" nan", "None", "NaN", " "]),
    ),
    "salutation": (
        people.normalize_salutation,
        {"Fr.": "Frau", "Hr. Dr.": "Herr Dr.", "Frau": "Frau", "fr.": "fr."},
    ),
    "gender": (
        people.normalize_gender,
        {"w": "Weiblich", "M": "Männlich", "divers": "divers", None: None},
    ),
    "postcode": (
        people.pad_postcode,
        {"1067": "01067", "80331": "80331", "123456": "123456", None: None},
    ),
    "street": (
        people.clean_street,
        {
            "Am Markt  5": "Am Markt",
            "Weg 1 2": "Weg 1",
            "Weg 12a": "Weg 12a",
            "12": "12",
        },
    ),
    "first word of street": (
        partial(people.clean_street, first_token=True),
        {"Am Markt 5": "Am"},
    ),
    "date": (
        dates.parse_mixed_date,
        dict.fromkeys(
            ["03.04.1990", " 3/4/1990", "3-4-1990", "1990/4/3", "1990-04-03 12:00"],
            date(1990, 4, 3),
        )
        | {"12/25/1990": date(1990, 12, 25), "1.1.0001": date.min}
        | dict.fromkeys(
            [
                "31.02.1990",
                "29.2.1900",
                "1.2.90",
                "1.1.0000",
                "1990.4.3",
                "1990-04-03T12:00",
                "1990",
            ]
        ),
    ),
    "own date format": (
        partial(dates.parse_mixed_date, formats=["M/d/yyyy"]),
        {"3/4/1990": date(1990, 3, 4)},
    ),
    "time": (
        dates.parse_event_time,
        {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)}
        | dict.fromkeys(
            [
                "2024-02-30 10:00:00",
                "2024-10-05 24:00:00",
                "2024-10-05",
                "2024-10-05 10:00:00.5",
            ]
        ),
    ),
}


def evaluate(spark, schema, function, inputs):
    df = make_df(spark, schema, inputs)
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", TEXT_CASES)
def test_parses_text_with_and_without_ansi_mode(spark, case, ansi):
    function, expected = TEXT_CASES[case]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = evaluate(
            spark, "text string", function, [(value,) for value in expected]
        )
    assert dict(zip(expected, results)) == expected


def test_house_number_falls_back_to_street_only_when_missing(spark):
    cases = {(None, "Am Markt 5"): 5, ("7.0", "Weg 9"): 7}
    cases |= dict.fromkeys([("12b", "Weg 9"), (None, "Weg 12a"), (None, "12")])
    schema = "number string, street string"
    assert evaluate(spark, schema, people.fill_house_number, list(cases)) == list(
        cases.values()
    )


def test_age_in_years_truncates_toward_zero(spark):
    cases = {
        date(2000, 10, 1): 24,
        date(2000, 10, 2): 23,
        date(2025, 9, 30): 0,
        date(2025, 10, 1): -1,
        None: None,
    }
    compute_age = partial(dates.age_years, as_of=date(2024, 10, 1))
    assert evaluate(
        spark, "born date", compute_age, [(birth_date,) for birth_date in cases]
    ) == list(cases.values())
    assert evaluate(spark, "age int", dates.age_band, [(-3,), (0,), (29,)]) == [
        -10,
        0,
        20,
    ]


def test_duration_counts_24_hour_periods_across_dst_transition(spark):
    cases = {
        (datetime(2024, 3, 1, 9), datetime(2024, 3, 2, 1)): 0,
        (datetime(2024, 3, 2, 17), datetime(2024, 3, 1, 9)): -1,
        (datetime(2024, 3, 31, 2, 30), datetime(2024, 4, 1, 3)): 1,
        (datetime(2024, 3, 1), None): None,
    }
    schema = "start timestamp_ntz, end timestamp_ntz"
    assert evaluate(spark, schema, dates.duration_days, list(cases)) == list(
        cases.values()
    )


def test_hour_start_ignores_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30)
    assert evaluate(
        spark, "time timestamp_ntz", dates.hour_start, [(dst_gap_time,)]
    ) == [datetime(2024, 3, 31, 2)]


def test_large_integral_floats_serialize_without_scientific_notation(spark):
    serialize = partial(text.to_wire_text, data_type=DoubleType())
    assert evaluate(spark, "value double", serialize, [(9e9,), (2.25,), (None,)]) == [
        "9000000000.0",
        "2.25",
        "None",
    ]


def test_clean_customers_is_idempotent_except_for_street_and_house_number(
    spark, odd_dir
):
    cleaned_once = clean_customers(Exports(spark, odd_dir).customer_file)
    cleaned_twice = clean_customers(
        conform_to_schema(cleaned_once, schemas.EXISTING_CUSTOMERS.schema)
    )
    assert to_multiset(cleaned_twice.drop("street", "house_number")) == to_multiset(
        cleaned_once.drop("street", "house_number")
    )
