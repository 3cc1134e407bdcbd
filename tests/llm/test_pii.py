"""Tests for PII detection and redaction. All addresses, phone numbers and card numbers are synthetic."""

import random
import re

from lendhouse.llm import pii
from tests.llm.corpus import make_documents_df, make_edge_case_rows, get_executed_plan
from tests.support import to_multiset, make_df


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def get_validated_spans(row):
    return tuple(tuple(span) for span in row.spans if span.kind != pii.DISCOVERED_KIND)


def get_discovered_values(pii_df):
    return {
        row.text[span.start : span.end]
        for row in pii_df.collect()
        for span in row.spans
        if span.kind == pii.DISCOVERED_KIND
    }


def test_validated_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        *"a@._-+() \n😀é05",
        "1.",
        "255.",
        "256.",
        "0007.",
        "x@y.z",
        "+49 ",
        "4111 1111 1111 1111",
        "0" * 6,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4@b.c",
        "999.1.1.1.1",
        "+1 (2) . (3) - 4 ((5)) 6  7  8  9",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    pii_df = pii.find_personal_data(make_documents_df(spark, rows + rows[:50]))
    assert not re.search("Python|Arrow|Pandas|Cartesian", get_executed_plan(pii_df))
    results = pii_df.collect()
    assert to_multiset(
        [(row.doc_id, get_validated_spans(row)) for row in results]
    ) == to_multiset(
        [(doc_id, find_reference_spans(text)) for doc_id, text in rows + rows[:50]]
    )
    assert {span.kind for row in results for span in row.spans} >= set(
        pii.FORMAT_PATTERNS
    )


def test_long_repetitive_input_does_not_hang_or_overflow_regex_matching(spark):
    repeats = 200_000
    texts = [
        "a" * repeats,
        "7" * repeats,
        "1 " * repeats,
        "a@b" + ".c" * repeats,
        "a." * repeats,
        "+1" + " " * repeats,
    ]
    texts.append("1.2.3.4, " * 5_000)
    pii_df = pii.find_personal_data(
        make_documents_df(
            spark,
            [(doc_id, f"{text}; z@example.org") for doc_id, text in enumerate(texts)],
        )
    )
    assert [
        len(row.spans) for row in pii_df.orderBy("doc_id").select("spans").collect()
    ] == [1, 1, 1, 2, 1, 1, 5_001]


def test_bootstrapping_expands_each_pass_and_ignores_low_precision_patterns(spark):
    local_numbers = [f"555-01{i:02}" for i in range(20)]
    texts = [f"Please ring me at +1 202 555 1{i:03} tonight" for i in range(120)]
    texts += [f"ring me at {number} tonight" for number in local_numbers] + [
        f"my pager: {number}" for number in local_numbers
    ]
    texts += [
        "my pager: PG-88771",
        "nothing tells that PG-88771 is one",
        "see order +1 202 555 1000",
    ]
    texts += [f"see order ON-{i}000" for i in range(1, 30)]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    assert get_discovered_values(
        pii.find_personal_data(docs_df, bootstrap=pii.BootstrapConfig(passes=1))
    ) == set(local_numbers)
    assert get_discovered_values(pii.find_personal_data(docs_df)) == {
        *local_numbers,
        "PG-88771",
    }


def test_custom_seeds_discover_new_pii_type_and_duplicates_add_no_support(spark):
    texts = [f"library card LC/{i}0000 expired" for i in range(12)]
    texts += ["write to a@example.org"] * 50 + ["write to XY-12345"]
    seeds_df = make_df(spark, "value string", [(f"LC/{i}0000",) for i in range(11)])
    assert get_discovered_values(
        pii.find_personal_data(
            make_documents_df(spark, list(enumerate(texts))), seeds_df
        )
    ) == {f"LC/{i}0000" for i in range(12)}


def test_redaction_replaces_only_pii_spans(spark):
    expected_redactions = {
        "😀 ida@example.org, 10.0.0.1\n": "😀 [EMAIL], [IP]\n",
        "4111 1111 1111 1111": "[CARD]",
        "x1.2.3.4_5.6.7.8@example.org or +1 (202) 555-0100.": "[EMAIL] or [PHONE].",
    }
    docs_df = make_documents_df(
        spark,
        [(None, text) for text in expected_redactions] * 2 + make_edge_case_rows(),
    )
    redacted_df = pii.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (None, text) for text in expected_redactions.values()
    ] * 2 + make_edge_case_rows()
    assert to_multiset(redacted_df.select("doc_id", "text", "spans")) == to_multiset(
        [(*row, "spans") for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(make_documents_df(spark, [])).isEmpty()
