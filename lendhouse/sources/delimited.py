"""Read delimited files delivered by branches: one record per line, a header, and a possibly unknown dialect.

Files are read as lines of raw bytes and parsed with `from_csv`. Spark's CSV reader would silently turn cp1252 into
replacement characters, and does not detect field count mismatches once columns are pruned.
"""

import codecs
import csv
import re
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    decode,
    endswith,
    expr,
    from_csv,
    is_valid_utf8,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    startswith,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from lendhouse.functions.text import MISSING_MARKERS, to_integer
from lendhouse.operators.ordering import number_rows
from lendhouse.operators.tables import skew_aware_join, with_computed_once
from lendhouse.runtime import materialize
from lendhouse.sources.paths import StoragePath
from lendhouse.sources.warehouse import POSITION

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (";", ",", "\t")

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
CP1252 = "cp1252"

_EXTRA_FIELDS = 1_000
_PARTS_PREFIX = "file_name="
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_CSV_EXPORT_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}

# cp1252 is Latin-1 with printable characters in place of most control codes from 0x80 to 0x9F.
_CP1252_EXTRAS = {
    chr(code): extra
    for code in range(0x80, 0xA0)
    if (extra := bytes([code]).decode(CP1252, errors="ignore"))
}


@dataclass(frozen=True)
class Dialect:
    delimiter: str
    encoding: str


@dataclass(frozen=True)
class DeliveredFile:
    """A file in a delivery: either a single file or a folder of ordered part files."""

    name: str
    path: str


@dataclass(frozen=True)
class ParsedFile:
    """A file's data lines, each with its `position`, `line` text and parsed `fields` (null if malformed)."""

    name: str
    dialect: Dialect
    header: tuple[str, ...]
    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.lines.where(col("fields").isNotNull())

    @property
    def rejects(self) -> DataFrame:
        """The lines with too few or too many fields."""
        return self.lines.where(col("fields").isNull()).select(
            "line", lit("field_count").alias("reason")
        )


def restore_delivery_files(lines_df: DataFrame, folder: str) -> None:
    """Restore a delivery folder from a table of its raw lines.

    Each file becomes a folder of ordered part files, so that no single task has to write all of it.
    """
    headers_df = lines_df.groupBy("file_name").agg(F.min("line_id").alias("header_id"))
    # Readers strip a BOM at the start of any part file. Prepend an empty line to preserve a BOM in a record.
    raw = col("line_bytes")
    record_has_bom = (col("line_id") > col("header_id")) & startswith(
        raw, lit(codecs.BOM_UTF8)
    )
    text = when(record_has_bom, concat(lit(b"\n"), raw)).otherwise(raw).cast("string")

    sort_keys = ["file_name", "line_id"]
    sorted_df = (
        skew_aware_join(lines_df, headers_df, "file_name")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.select("file_name", text).write.partitionBy("file_name").text(
        folder, lineSep="\r\n"
    )


def list_csv_files(spark: SparkSession, folder: str) -> list[DeliveredFile]:
    """List the files in a delivery folder whose names end in `.csv`."""
    root = StoragePath(spark, folder)
    files = [
        DeliveredFile(_parse_file_name(entry), str(root / entry))
        for entry in root.entry_names()
    ]
    return [file for file in files if file.name.endswith(".csv")]


def _parse_file_name(entry: str) -> str:
    return (
        unquote(entry.removeprefix(_PARTS_PREFIX))
        if entry.startswith(_PARTS_PREFIX)
        else entry
    )


def parse(
    spark: SparkSession,
    file: DeliveredFile,
    dialect: Dialect | None = None,
    width: int | None = None,
) -> ParsedFile:
    """Split a file's lines into fields. Empty lines are skipped and empty fields are null.

    If `dialect` is omitted, the encoding is UTF-8 when the whole file is valid UTF-8 and cp1252 otherwise, and the
    delimiter is the most frequent candidate in the header. `width`, the expected field count, defaults to the header's.
    """
    raw_header, raw_lines_df = _read_header_and_lines(spark, file)
    encoding = dialect.encoding if dialect else _detect_encoding(spark, file)
    header_line = _decode_header(raw_header, encoding)
    dialect = dialect or Dialect(max(DELIMITERS, key=header_line.count), encoding)
    header = tuple(next(csv.reader([header_line], delimiter=dialect.delimiter)) or [""])

    lines_df = raw_lines_df.where(length("raw") > 0).select(
        "position", _decode(col("raw"), encoding).alias("line")
    )
    return ParsedFile(
        file.name,
        dialect,
        header,
        _with_fields(lines_df, dialect.delimiter, width or len(header)),
    )


def _read_header_and_lines(
    spark: SparkSession, file: DeliveredFile
) -> tuple[bytes, DataFrame]:
    """Return the raw header and the remaining lines. Later lines identical to the header are kept as records."""
    path = StoragePath(spark, file.path)
    first_part = (
        path / min(path.entry_names(), key=lambda name: (len(name), name))
        if path.is_folder()
        else path
    )
    first_split_df = _text(spark, first_part).where(
        col("_metadata.file_block_start") == 0
    )
    header_row = first_split_df.select(
        _raw_line_column().alias("raw"), "_metadata.file_name"
    ).first()
    lines_df = _with_position(_text(spark, path))
    if header_row is None:
        return b"", lines_df

    equals_header = col("raw") == lit(header_row.raw)
    in_first_split = (col("position.part") == header_row.file_name) & (
        col("position.split") == 0
    )
    repeated_headers_df = _with_position(first_split_df).where(equals_header).offset(1)
    return bytes(header_row.raw), lines_df.where(
        ~(equals_header & in_first_split)
    ).union(repeated_headers_df)


def _text(spark: SparkSession, path: StoragePath) -> DataFrame:
    return spark.read.text(path.literal, lineSep="\n")


def _raw_line_column() -> Column:
    """Return the line as bytes, stripping the carriage return of a CRLF line ending."""
    raw = col("value").cast("binary")
    return when(
        endswith(raw, lit(b"\r")), substring(raw, 1, length(raw) - 1)
    ).otherwise(raw)


def _with_position(text_df: DataFrame) -> DataFrame:
    """Return the raw lines with a `position` struct that sorts in file order."""
    part_name = col("_metadata.file_name")
    position = struct(
        length(part_name).alias("part_name_length"),
        part_name.alias("part"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
    )
    return text_df.select(position.alias("position"), _raw_line_column().alias("raw"))


def _detect_encoding(spark: SparkSession, file: DeliveredFile) -> str:
    invalid_df = _text(spark, StoragePath(spark, file.path)).where(
        ~is_valid_utf8("value")
    )
    return UTF_8 if invalid_df.isEmpty() else CP1252


def _decode(raw: Column, encoding: str) -> Column:
    if encoding != CP1252:
        return decode(raw, encoding)
    return translate(
        decode(raw, LATIN_1), "".join(_CP1252_EXTRAS), "".join(_CP1252_EXTRAS.values())
    )


def _decode_header(raw: bytes, encoding: str) -> str:
    raw = raw.removeprefix(codecs.BOM_UTF8)
    return (
        raw.decode(LATIN_1).translate(str.maketrans(_CP1252_EXTRAS))
        if encoding == CP1252
        else raw.decode(encoding)
    )


def _with_fields(lines_df: DataFrame, delimiter: str, width: int) -> DataFrame:
    names = [f"field_{index}" for index in range(width)]
    schema = ", ".join(f"{name} string" for name in [*names, "malformed"])
    # The parser fails on a line that exceeds `maxColumns`, so reject such lines before parsing.
    max_fields = width + _EXTRA_FIELDS
    sep_pattern = re.escape(delimiter)
    quoted_field_pattern = (
        rf'(?:\A|(?<={sep_pattern}))"(?:[^"]++|"")*+"(?={sep_pattern}|\z)'
    )
    delimiter_count = regexp_count(
        regexp_replace("line", quoted_field_pattern, ""), lit(sep_pattern)
    )
    within_limit = (octet_length("line") < max_fields) | (delimiter_count < max_fields)

    options = {
        "sep": delimiter,
        "escape": '"',
        "columnNameOfCorruptRecord": "malformed",
        "maxColumns": max_fields + 1,
    }
    record = col("record")
    fields = when(
        record.isNotNull() & record["malformed"].isNull(),
        array(*[record[name] for name in names]),
    )
    parsed_df = with_computed_once(
        lines_df, record=from_csv(when(within_limit, col("line")), schema, options)
    )
    return parsed_df.select("position", "line", fields.alias("fields"))


def cast_fields_to_schema(schema: StructType) -> list[Column]:
    """Cast a record's fields to `schema` by position. Values that cannot be cast become null."""

    def cast_field(text: Column, data_type: DataType) -> Column:
        return (
            to_integer(text, data_type)
            if isinstance(data_type, IntegralType)
            else text.try_cast(data_type)
        )

    return [
        cast_field(col("fields")[index], field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def read_csv(
    spark: SparkSession, path: str, dialect: Dialect, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read a file of known dialect. Return its records, cast to `schema` with a `row_no`, and its rejected lines."""
    parsed = parse(
        spark,
        DeliveredFile(StoragePath(spark, path).name, path),
        dialect,
        width=len(schema),
    )
    # Materialize first: positions are comparable only within one scan, and row numbering needs several scans.
    file = replace(parsed, lines=materialize(parsed.lines))
    numbered_df = number_rows(file.records, ["position"], "row_no", 1)
    return numbered_df.select("row_no", *cast_fields_to_schema(schema)), file.rejects


def infer_table(file: ParsedFile) -> tuple[DataFrame, int]:
    """Return the typed records, with the header's columns followed by `POSITION`, and the rejected line count.

    Each column is inferred as bigint, double or string from all its values, in one pass and without shuffling cells.
    """

    def get_type_rank(text: Column) -> Column:
        is_bigint = when(~text.contains("."), text.try_cast("bigint")).isNotNull()
        return (
            when(~text.rlike(_NUMBER_PATTERN), 2)
            .when(is_bigint, 0)
            .when(text.isNotNull(), 1)
        )

    lines_df = file.lines.select(
        "position", transform("fields", _nullify_missing_marker).alias("cells")
    )
    max_rank_exprs = [
        expr(f"max(generalities[{index}])") for index in range(len(file.header))
    ]
    type_ranks_df = with_computed_once(
        lines_df, generalities=transform("cells", get_type_rank)
    )
    rejected_count, *max_ranks = type_ranks_df.agg(
        count_if(col("generalities").isNull()), *max_rank_exprs
    ).first()

    types = [{0: "bigint", 1: "double"}.get(rank, "string") for rank in max_ranks]
    typed_columns = [
        lines_df.cells[index].try_cast(data_type)
        for index, data_type in enumerate(types)
    ]
    records_df = lines_df.where(col("cells").isNotNull()).select(
        *typed_columns, "position"
    )
    return (
        records_df.toDF(*_make_unique_column_names(file.header), POSITION),
        rejected_count,
    )


def _explode_cells(file: ParsedFile) -> DataFrame:
    fields_df = file.records.select(posexplode("fields").alias("column_no", "field"))
    return fields_df.select(
        "column_no", _nullify_missing_marker(col("field")).alias("cell_text")
    )


def _nullify_missing_marker(field: Column) -> Column:
    """Replace missing-value markers with null in a field of a schemaless file. Other values are unchanged."""
    return when(~field.isin(*MISSING_MARKERS), field)


def _make_unique_column_names(header: tuple[str, ...]) -> list[str]:
    """Return the header's column names, adding an index suffix to blank, duplicate or reserved names."""
    names: dict[str, str] = {}
    for index, name in enumerate(header):
        name = name if name.strip() else f"column_{index}"
        while name.lower() in (*names, POSITION):
            name = f"{name}_{index}"
        names[name.lower()] = name
    return list(names.values())


def value_counts(file: ParsedFile) -> DataFrame:
    """Count the occurrences of each value per column, to profile a file before loading it."""
    counts_df = (
        _explode_cells(file)
        .groupBy("column_no", "cell_text")
        .agg(count("*").alias("cell_count"))
    )
    column_name = lit(list(file.header))[col("column_no")]
    return counts_df.select(
        lit(file.name).alias("file_name"),
        "column_no",
        column_name.alias("column_name"),
        "cell_text",
        "cell_count",
    )


def export_csv(df: DataFrame, folder: str) -> str:
    """Write comma-separated UTF-8 with a header and quotes escaped by doubling, and return the output subfolder.

    Exports are numbered sequentially and `read_export` reads the latest. Earlier exports are never deleted.
    """
    target = _get_export_folder(df.sparkSession, folder, offset=1)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    target.fill(df.write.options(**_CSV_EXPORT_OPTIONS, **whitespace_options).csv)
    return str(target)


def read_export(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest output of `export_csv`. Strings round-trip unchanged, except that empty strings become null."""
    return spark.read.options(**_CSV_EXPORT_OPTIONS).csv(
        _get_export_folder(spark, folder).literal, schema, multiLine=True
    )


def _get_export_folder(
    spark: SparkSession, folder: str, offset: int = 0
) -> StoragePath:
    root = StoragePath(spark, folder)
    versions = [
        int(match[1])
        for name in root.entry_names()
        if (match := re.fullmatch("export-([0-9]+)", name))
    ]
    return root / f"export-{max(versions, default=0) + offset}"
