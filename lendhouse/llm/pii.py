"""Detect PII using validated formats, and discover further identifiers by bootstrapping from context patterns.

Implemented entirely with DataFrame expressions. A single pass extracts a narrow table of mentions from the texts, and
bootstrapping runs on that table (based on Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text
Collections").
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    format_string,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    rint,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from lendhouse.llm.columns import let, row_key
from lendhouse.operators.tables import skew_aware_join
from lendhouse.runtime import materialize

DISCOVERED_KIND = "identifier"

# Regexes for each format, in tie-break order for spans with the same start. Possessive quantifiers and lookbehinds do
# not affect the matches. They keep matching linear and prevent stack overflows on long runs of letters or digits.
FORMAT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = (*FORMAT_PATTERNS, DISCOVERED_KIND)

# Candidate identifiers: alphanumeric runs joined by single separators and containing at least one digit or "@".
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._/@-])(?=(?:[A-Za-z]++[._/-]?+)*+[0-9@])"
    r"[A-Za-z0-9]++(?:[._/@-][A-Za-z0-9]++)*+"
)
_MIN_CANDIDATE_LENGTH = 6
_MIN_CANDIDATE_DIGITS = 4

# Every mention contains an "@" or four digits joined only by letters or separators, so other texts can be skipped.
_PREFILTER_PATTERN = r"@|[0-9](?:(?:[ ().-]++|[A-Za-z._/-]*+)[0-9]){3}"

_CONTEXT_LENGTH = 60
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, covered: int>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration settings for bootstrapping from context patterns.

    A pattern is trusted if it occurs with at least `min_support` known identifiers and reaches `min_confidence`.
    Its matches count as known identifiers in the next pass, with their confidence multiplied by `damping`.
    """

    passes: int = 3
    min_support: int = 5
    min_confidence: float = 0.8
    damping: float = 0.95


def find_personal_data(
    docs_df: DataFrame,
    seeds_df: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add `spans` with the `kind`, `start` and exclusive `end` (in code points) of each PII match, ordered by start.

    Each regex in `FORMAT_PATTERNS` produces leftmost, non-overlapping matches. IP octets must be at most 255, card
    numbers must have 12 to 19 digits and pass the Luhn check, and phone numbers must have 9 to 15 digits. Validated
    matches seed the bootstrapping, along with the `value` column of `seeds_df` (e.g. known customer numbers).
    Discovered identifiers are tagged `DISCOVERED_KIND` wherever they occur, and never overlap a validated match.

    Null or empty texts have no spans. Duplicate rows get the same spans and do not increase a pattern's support.
    """
    annotated_df = _annotate_spans(docs_df.drop("spans"), seeds_df, bootstrap)
    return annotated_df.select(
        "row.*",
        transform("spans", lambda span: span.dropFields("covered")).alias("spans"),
    )


def redact(
    docs_df: DataFrame,
    seeds_df: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with placeholders such as `[EMAIL]`.

    All rows and columns are preserved, and null texts stay null. Spans fully covered by earlier spans get no placeholder.
    """
    text = col("row.text")
    redacted_text = when(size("spans") > 0, _mask_spans(text, col("spans"))).otherwise(
        text
    )
    return _annotate_spans(docs_df, seeds_df, bootstrap).select(
        inline(array(col("row").withField("text", redacted_text)))
    )


def _annotate_spans(
    docs_df: DataFrame, seeds_df: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return each input row as a `row` struct with its `spans`. Only rows that match the prefilter are shuffled."""
    keyed_df = docs_df.select(
        row_key().alias("key"), col("text").cast("string"), struct("*").alias("row")
    )
    may_contain_pii = coalesce(col("text").rlike(_PREFILTER_PATTERN), lit(False))
    prefiltered_df = keyed_df.where(may_contain_pii)

    mentions_df = materialize(_extract_mentions(prefiltered_df))
    validated_df = mentions_df.where(col("kind") != DISCOVERED_KIND)
    known_df = validated_df.select("value")
    if seeds_df is not None:
        known_df = known_df.union(seeds_df.select(lower("value")))
    identifiers_df = _bootstrap_identifiers(mentions_df, known_df, bootstrap)
    discovered_df = mentions_df.where(col("kind") == DISCOVERED_KIND).join(
        identifiers_df, "value", "left_semi"
    )

    empty_spans = array().cast(_SPANS_TYPE)
    annotated_df = skew_aware_join(
        prefiltered_df,
        _collect_document_spans(validated_df.unionByName(discovered_df)),
        "key",
        "left",
    )
    skipped_df = keyed_df.where(~may_contain_pii).select(
        "row", empty_spans.alias("spans")
    )
    return annotated_df.select(
        "row", coalesce("spans", empty_spans).alias("spans")
    ).union(skipped_df)


def _extract_mentions(df: DataFrame) -> DataFrame:
    """Return validated format matches and candidates that do not overlap them, with offsets and context patterns."""
    forward_window = Window.partitionBy("key").orderBy("start", "kind")
    reverse_window = Window.partitionBy("key").orderBy(desc("start"), desc("kind"))
    is_format_match = col("kind") != DISCOVERED_KIND
    overlaps_previous = F.max(when(is_format_match, col("end"))).over(
        forward_window
    ) > col("start")
    overlaps_next = F.min(when(is_format_match, col("start"))).over(
        reverse_window
    ) < col("end")
    valid_df = _extract_regex_matches(df).where(_is_valid(col("kind"), col("value")))
    flagged_df = valid_df.withColumn(
        "overlaps", (overlaps_previous | overlaps_next).eqNullSafe(True)
    )
    return flagged_df.where(is_format_match | ~col("overlaps")).select(
        "key",
        "kind",
        "start",
        "end",
        lower("value").alias("value"),
        _extract_context_patterns(col("before"), col("after")).alias("patterns"),
    )


def _extract_regex_matches(df: DataFrame) -> DataFrame:
    """Return all regex matches. Spark does not report offsets, so they are a running sum of gap and match lengths."""
    match_structs = [
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(regex), 0).alias("values"),
            split("text", regex).alias("gaps"),
        )
        for kind, regex in (
            FORMAT_PATTERNS | {DISCOVERED_KIND: _CANDIDATE_PATTERN}
        ).items()
    ]
    matches_with_context = arrays_zip(
        col("values").alias("value"),
        F.slice("gaps", 1, size("values")).alias("before"),
        F.slice("gaps", 2, size("values")).alias("after"),
    )
    extracted_df = df.select("key", inline(array(*match_structs)))
    matches_df = extracted_df.select(
        "key", "kind", posexplode(matches_with_context).alias("number", "match")
    ).select(
        "key",
        "kind",
        "number",
        col("match.value").alias("value"),
        (length("match.before") + length("match.value")).alias("advance"),
        right("match.before", lit(_CONTEXT_LENGTH)).alias("before"),
        left("match.after", lit(_CONTEXT_LENGTH)).alias("after"),
    )
    end_offset = (
        F.sum("advance")
        .over(Window.partitionBy("key", "kind").orderBy("number"))
        .cast("int")
    )
    with_end_df = matches_df.distinct().repartition("key").withColumn("end", end_offset)
    return with_end_df.withColumn("start", col("end") - length("value"))


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    is_identifier_like = value.contains("@") | (length(digits) >= _MIN_CANDIDATE_DIGITS)
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            kind == "card", when(length(digits).between(12, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .when(
            kind == DISCOVERED_KIND,
            (length(value) >= _MIN_CANDIDATE_LENGTH) & is_identifier_like,
        )
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    weighted_digits = transform(
        reversed_digits, lambda digit, index: digit * (1 + index % 2)
    )
    checksum = aggregate(
        weighted_digits,
        lit(0),
        lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
    )
    return checksum % 10 == 0


def _extract_context_patterns(left_context: Column, right_context: Column) -> Column:
    """Return the available context patterns: previous word, previous two words, next two words, and one on each side."""

    def extract_words(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    prev_word, second_prev_word = (
        try_element_at(extract_words(left_context), lit(index)) for index in (-1, -2)
    )
    next_word, second_next_word = (
        try_element_at(extract_words(right_context), lit(index)) for index in (1, 2)
    )
    space, slot = lit(" "), lit(" _ ")
    templates = [
        (prev_word, slot),
        (second_prev_word, space, prev_word, slot),
        (slot, next_word, space, second_next_word),
        (prev_word, slot, next_word),
    ]
    return array_compact(array(*[concat(*parts) for parts in templates]))


def _bootstrap_identifiers(
    mentions_df: DataFrame, seeds_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the `value` and `confidence` of the seeds and of all identifiers matched by trusted patterns.

    Patterns and values form a bipartite graph with deduplicated edges. Each pass scores patterns by the mean confidence
    of their values, then scores each value by the probability that at least one of its trusted patterns is correct.
    """
    edges_df = materialize(
        mentions_df.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    scored_seeds_df = seeds_df.withColumn("confidence", lit(1.0))
    known_df = scored_seeds_df.distinct()
    for _ in range(bootstrap.passes):
        # Smooth with one extra unknown value per pattern, so a few chance matches cannot yield full confidence.
        smoothed_mean = F.sum("confidence") / (count("*") + 1)
        by_pattern = edges_df.join(known_df, "value", "left").groupBy("pattern")
        patterns_df = by_pattern.agg(
            count("confidence").alias("support"), smoothed_mean.alias("confidence")
        )
        trusted_df = patterns_df.where(
            (col("support") >= bootstrap.min_support)
            & (col("confidence") >= bootstrap.min_confidence)
        )
        value_confidence = bootstrap.damping * (1 - product(1 - col("confidence")))
        discovered_df = (
            skew_aware_join(edges_df, trusted_df, "pattern")
            .groupBy("value")
            .agg(_quantize_confidence(value_confidence).alias("confidence"))
        )
        known_df = materialize(
            scored_seeds_df.union(discovered_df)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
    return known_df


def _quantize_confidence(confidence: Column) -> Column:
    """Round to a multiple of 2**-16, so floating-point sums are exact and results do not depend on row order."""
    return rint(confidence * 2**16) / 2**16


def _collect_document_spans(mentions_df: DataFrame) -> DataFrame:
    """Collect the sorted spans for each key. `covered` is the maximum end offset of the preceding spans."""
    ranked_df = mentions_df.withColumn(
        "precedence", array_position(lit(list(PII_KINDS)), col("kind"))
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "precedence")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_df = ranked_df.withColumn(
        "covered", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    span = struct("kind", "start", "end", "covered").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "precedence", span)))
    return coverage_df.groupBy("key").agg(sorted_spans["span"].alias("spans"))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slice a character array, since each substring call would scan from the start."""

    def build_masked_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            )

        def mask_span(span: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["end"] > span["covered"],
                concat(slice_text(span["covered"], span["start"]), placeholder),
            )

        trailing_text = slice_text(array_max(spans["end"]), size(characters))
        return concat(array_join(transform(spans, mask_span), ""), trailing_text)

    return let(split(text, ""), build_masked_text)
