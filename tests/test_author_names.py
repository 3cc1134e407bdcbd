from lendhouse.operators.author_names import split_author_names
from lendhouse.plans import staging
from tests.support import to_multiset, make_df

# The names are synthetic test data.
AUTHOR_CASES = {
    "Ida Beispiel": [("Ida", "Beispiel")],
    " Ida  Marie\tBeispiel ": [("Ida Marie", "Beispiel")],
    "Beispiel, Ida": [("Ida", "Beispiel")],
    "Beispiel, Ida Marie": [("Ida Marie", "Beispiel")],
    "Muster Beispiel, I. M.": [("I. M.", "Muster Beispiel")],
    "Beispiel, Ida von": [("Ida", "von Beispiel")],
    "van der Muster, Max Emil": [("Max Emil", "van der Muster")],
    "Max van der Muster": [("Max", "van der Muster")],
    "Max de Muster Beispiel": [("Max", "de Muster Beispiel")],
    "Max von und zu Muster": [("Max", "von und zu Muster")],
    "Max Muster Jr.": [("Max", "Muster Jr.")],
    "Max Muster, Jr.": [("Max", "Muster Jr.")],
    "Muster, Max, Jr.": [("Max", "Muster Jr.")],
    "Muster, Jr., Max Emil": [("Max Emil", "Muster Jr.")],
    "Ida Beispiel (Hrsg.)": [("Ida", "Beispiel")],
    "Beispiel, Ida [Übers.]; Muster, Max, Hrsg.": [
        ("Ida", "Beispiel"),
        ("Max", "Muster"),
    ],
    "Ida Beispiel u.a.": [("Ida", "Beispiel")],
    "Ed Muster, et al.": [("Ed", "Muster")],
    "Musteros": [(None, "Musteros")],
    "von Muster": [(None, "von Muster")],
    "Ida Beispiel, Max Muster": [("Ida", "Beispiel"), ("Max", "Muster")],
    "Beispiel, Ida; Muster, Max": [("Ida", "Beispiel"), ("Max", "Muster")],
    "Ida Beispiel, Max Muster und Émile Probe,": [
        ("Ida", "Beispiel"),
        ("Max", "Muster"),
        ("Émile", "Probe"),
    ],
    " , ": [],
    "nan": [],
    None: [],
}


def test_splits_common_author_name_formats(spark):
    result_df = split_author_names(
        make_df(spark, "author string", [(author,) for author in AUTHOR_CASES] * 2)
    )
    expected = [
        (author, position, *name)
        for author, names in AUTHOR_CASES.items()
        for position, name in enumerate(names, 1)
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_splitting_catalogue_authors_preserves_tokens(spark, data_root):
    tokens_by_author = {}
    for row in staging.split_author_names(spark, str(data_root / "sf0.01")).collect():
        tokens_by_author.setdefault(row.author, []).extend(
            f"{row.given_name or ''} {row.family_name}".split()
        )
    assert tokens_by_author and all(
        sorted(author.replace(",", " ").split()) == sorted(tokens)
        for author, tokens in tokens_by_author.items()
    )
