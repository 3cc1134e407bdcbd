"""Small test corpora. All texts are synthetic, including the malformed ones and any personal data."""

import random
import re

from pyspark.sql.functions import length, lit

from tests.support import make_df

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si tu va ze ko la".split(),
    "bb": "brö dän fü gört hi jä kru mö nüz pfa scha zwi".split(),
    "cc": "да же ко ли мо ну пе ры су та фи ха".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "Ärger ÄRGER ärger A a",
    "no break space\x1cand\x85more  blanks \n\n here ",
    "😀 é \x00 İ ΟΔΟΣ 中文没有空格 \U000323b0x ٣½",
    "it's I'LL 'twas.'s 1.5, x.,y\n.\nz !\n\nq",
    "a<|endoftext|> b <|endoftext|><|startoftext|>\n<|ENDOFTEXT|>",
    "﻿mark\r\nmark\r\n \n \nmark",
    "12345 ... 67",
]

# Column names used internally by the operators, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row key serial fraction rank total slice count size node digest spans ids shard slot score kept part length "
    "piece start offset lang_pred n_words component_id cell unit weight quality a.b"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def make_edge_case_rows(
    first_id: int = 10_000, long_words: int = 30_000
) -> list[tuple]:
    """Return (id, text) rows with unusual and very long texts; null, extreme and duplicate ids; and duplicate rows."""
    rng = random.Random(1)
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(rng, long_words)], first_id))
    rows += [
        (doc_id, generate_text(rng, 60))
        for doc_id in (None, None, -5, -5, 2**63 - 1, -(2**63))
    ]
    return [*rows, rows[0], rows[-1], rows[-1], (None, None)]


def make_documents_df(spark, rows, partitions: int = 3):
    """Build a DataFrame from rows of id, text and optional language and source, adding the conflicting columns."""
    docs = make_df(
        spark, "doc_id long, text string, lang string, source string", rows
    ).repartition(partitions)
    return with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )


def with_conflicting_columns(df):
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def split_words(text: str | None, lower: bool = False) -> list[str]:
    normalized = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the connected component label of each node from 0 to `num_nodes` - 1."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            labels = [
                labels[src] if label == labels[dst] else label for label in labels
            ]
    return labels


def get_group_min_ids(ids: list, groups: list[int]) -> list:
    """Return the minimum id in each item's group, ignoring nulls."""
    return [
        min(
            (i for i, g in zip(ids, groups) if g == group and i is not None),
            default=None,
        )
        for group in groups
    ]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
