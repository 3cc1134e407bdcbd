"""Tests for delivered files. All file contents, including malformed lines, are synthetic."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from lendhouse import schemas
from lendhouse.jobs import delivery, publishing
from lendhouse.operators.messages import TOPICS
from lendhouse.sources import delimited
from lendhouse.sources.delimited import Dialect
from lendhouse.sources.topics import FolderTopics
from lendhouse.sources.warehouse import Warehouse
from tests.support import to_multiset, make_df, make_log_df, settings, parse_loan_events


def write_delivery(folder, **files):
    folder.mkdir(exist_ok=True)
    for stem, content in files.items():
        (folder / f"{stem}.csv").write_bytes(content)
    return str(folder)


@pytest.mark.parametrize(
    ("content", "dialect", "fields"),
    [
        ("\ufeffa;b,c\nä;1\n".encode(), Dialect(";", "UTF-8"), ["ä", "1"]),
        (
            "a\tb\r\n„x“ – €\t1\r\n".encode("cp1252"),
            Dialect("\t", "cp1252"),
            ["„x“ – €", "1"],
        ),
        (b'a,b\n\n" x,""y""",\\', Dialect(",", "UTF-8"), [' x,"y"', "\\"]),
    ],
)
def test_detects_dialect_from_file(spark, tmp_path, content, dialect, fields):
    parsed = delimited.parse(
        spark, *delimited.list_csv_files(spark, write_delivery(tmp_path, one=content))
    )
    assert (parsed.dialect, parsed.header[0]) == (dialect, "a")
    assert [row.fields for row in parsed.lines.collect()] == [fields]


def test_multi_split_read_preserves_order_and_drops_only_header(
    spark, tmp_path, thin_slices
):
    lines = [
        "id;name",
        "id;name",
        *[f"{index};x" for index in range(300)],
        "id;name",
        "1;2;3",
    ]
    path = write_delivery(tmp_path, big="\n".join(lines).encode()) + "/big.csv"
    schema = schemas.columns(id=schemas.BIGINT, name=schemas.TEXT)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        records_df, rejects_df = delimited.read_csv(
            spark, path, Dialect(";", "UTF-8"), schema
        )
    assert [row.id for row in records_df.orderBy("row_no").collect()] == [
        None,
        *range(300),
        None,
    ]
    assert to_multiset(rejects_df) == {("1;2;3", "field_count"): 1}


def test_multipart_restore_preserves_lines_with_bom(spark, tmp_path):
    lines = [f"\ufeff{index}" for index in range(40)]
    archived_df = make_df(
        spark,
        schemas.CSV_LINES,
        [(index, "a.csv", line.encode()) for index, line in enumerate(lines)],
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"},
    ):
        delimited.restore_delivery_files(archived_df, str(tmp_path / "files"))
    parsed = delimited.parse(
        spark, *delimited.list_csv_files(spark, str(tmp_path / "files"))
    )
    assert parsed.header == ("0",)
    assert [row.line for row in parsed.lines.orderBy("position").collect()] == lines[1:]


def test_lines_exceeding_max_columns_are_rejected_and_counted(
    spark, warehouse, tmp_path
):
    delimiters = ";" * 21_000
    folder = write_delivery(
        tmp_path,
        wide=f'a;b\n{delimiters}\n"{delimiters}";1\nx"{delimiters}"\n'.encode(),
    )
    (result,) = delivery.bulk_load(warehouse, folder)
    assert (result.error, result.rejected_count) == (None, 2)
    assert to_multiset(warehouse.read("wide")) == {(delimiters, 1): 1}


def test_empty_file_has_no_records(spark, tmp_path):
    assert delimited.parse(
        spark, *delimited.list_csv_files(spark, write_delivery(tmp_path, empty=b""))
    ).lines.isEmpty()


def test_rerun_overwrites_table_and_rejects(spark, warehouse, tmp_path):
    delivery.bulk_load(warehouse, write_delivery(tmp_path, Bewertung=b"old\nx\n1;2\n"))
    delivery.bulk_load(
        warehouse,
        write_delivery(tmp_path, Bewertung=b"id;score;note\n1;2.5;None\n2;nan; a\n3\n"),
    )
    assert warehouse.read("Bewertung").dtypes == [
        ("id", "bigint"),
        ("score", "double"),
        ("note", "string"),
    ]
    assert to_multiset(warehouse.read("Bewertung")) == to_multiset(
        [(1, 2.5, None), (2, None, " a")]
    )
    assert to_multiset(
        warehouse.read(delivery.get_rejects_table_name("Bewertung"))
    ) == {("3", "field_count"): 1}


def test_failed_write_is_reported_and_other_files_load(spark, tmp_path):
    (tmp_path / "tables" / "blocked" / "in the way").mkdir(parents=True)
    warehouse = Warehouse(spark, "partly_blocked", str(tmp_path / "tables"))
    results = delivery.bulk_load(
        warehouse, write_delivery(tmp_path / "files", blocked=b"a\n1\n", fine=b"a\n2\n")
    )
    assert {file.stem: file.error is None for file in results} == {
        "blocked": False,
        "fine": True,
    }
    assert to_multiset(
        delivery.build_column_report(warehouse, results).select(
            "table_name", "row_count"
        )
    ) == {("fine", 1): 1}


def test_loaded_tables_are_published_as_keyed_messages(spark, warehouse, tmp_path):
    folder = write_delivery(
        tmp_path,
        Katalog=b"Titel,ID_Bestand,Jahr,Gattung,Kennung,Zugriffsort\nHafen,41,1987.0,Roman,abC1,xyZ2\n,41,,,,\n",
        Kunde=b"ID_Kunde,Kundennr\n0,88\n9,\n",
        Rezensionen=b"ID_Kunde;ID_Buch;Wertung;Rezension\n7;3;8;gut\n",
    )
    topics = FolderTopics.scratch(spark)
    log_df = make_log_df(
        spark, parse_loan_events("L1") + parse_loan_events("L2", copy_id=5, first_seq=1)
    )
    publishing.load_and_publish(warehouse, folder, log_df, topics, mode="R")
    assert to_multiset(
        topics.read(TOPICS).select("msg_key", "msg_value")
    ) == to_multiset(
        [
            (
                "41",
                "Leihe; 2024-01-02 09:00:00; False; 7; 41; Hafen; None; 1987.0; Roman; abC1; xyZ2",
            ),
            ("1", "Neukunde; 501; 0; 88" + "; None" * 15),
            ("2", "Neukunde; 502; 9" + "; None" * 16),
            ("1", "Bewertung; 7; 3; None; gut"),
        ]
    )


def test_multipart_files_are_published_in_line_order(spark, warehouse, tmp_path):
    # Spark reads the larger part file first, which here is the second one.
    parts = {
        "Kunde": ["ID_Kunde\n0\n1", "\n".join(map(str, range(2, 200)))],
        "Rezensionen": ["ID_Kunde\n0\n1", "\n".join(map(str, range(2, 200)))],
        "Katalog": ["ID_Bestand;Titel\n41;first", "41;a later one\n" * 99],
    }
    for stem, contents in parts.items():
        (tmp_path / f"{stem}.csv").mkdir()
        for index, content in enumerate(contents):
            (tmp_path / f"{stem}.csv" / f"part-{index}").write_text(content)
    topics = FolderTopics.scratch(spark)
    publishing.load_and_publish(
        warehouse, str(tmp_path), make_log_df(spark, parse_loan_events("L1")), topics
    )
    assert get_published_messages(topics, "Neukunden", 1, 2) == [
        (str(index + 1), str(501 + index), str(index)) for index in range(200)
    ]
    assert get_published_messages(topics, "Bewertung", 1) == [
        (str(index + 1), str(index)) for index in range(200)
    ]
    assert get_published_messages(topics, "Transaktion", 5) == [("41", "first")]


def get_published_messages(topics, topic, *field_indices):
    messages = topics.read([topic]).orderBy("seq").collect()
    return [
        (row.msg_key, *[row.msg_value.split("; ")[index] for index in field_indices])
        for row in messages
    ]


def test_retry_is_idempotent_and_next_delivery_continues_numbering(
    spark, warehouse, tmp_path
):
    topics = FolderTopics.scratch(spark)

    def publish(customers, title, events, through=topics):
        folder = write_delivery(
            tmp_path,
            Kunde=b"ID_Kunde\n" + customers,
            Katalog=b"ID_Bestand;Titel\n41;" + title,
        )
        publishing.load_and_publish(
            warehouse, folder, make_log_df(spark, parse_loan_events(events)), through
        )

    def fail_after_publish(*args, **kwargs):
        topics.publish(*args, **kwargs)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        publish(
            b"7\n8", b"Hafen", "L1", through=SimpleNamespace(publish=fail_after_publish)
        )
    publish(b"7\n8", b"Hafen", "L1")
    assert topics.read(TOPICS).count() == 3

    publish(b"9", b"Der Hafen", "L1 R4")
    assert get_published_messages(topics, "Neukunden", 1, 2) == [
        ("1", "501", "7"),
        ("2", "502", "8"),
        ("1", "503", "9"),
    ]
    assert get_published_messages(topics, "Transaktion", 0, 5) == [
        ("41", "Leihe", "Hafen"),
        ("41", "Rückgabe", "Der Hafen"),
    ]
    assert sorted(row.seq for row in topics.read(TOPICS).collect()) == [1, 2, 3, 4, 5]


def test_failed_write_aborts_publishing(spark, warehouse, tmp_path):
    (warehouse.folder("Katalog") / "in the way").make_folder()
    folder = write_delivery(tmp_path, Kunde=b"ID_Kunde\n7", Katalog=b"ID_Bestand\n41")
    topics = FolderTopics.scratch(spark)
    with pytest.raises(publishing.IncompleteDeliveryError, match="Katalog"):
        publishing.load_and_publish(warehouse, folder, make_log_df(spark, []), topics)
    assert topics.read(TOPICS).isEmpty()


def test_unreadable_file_aborts_publishing(spark, warehouse, tmp_path):
    folder = write_delivery(tmp_path, Kunde=b"ID_Kunde\n7\n")
    topics = FolderTopics.scratch(spark)
    (tmp_path / "Katalog.csv").mkdir()
    (tmp_path / "Katalog.csv" / "part-0.gz").write_bytes(b"not compressed at all")
    with pytest.raises(Py4JJavaError):
        publishing.load_and_publish(warehouse, folder, make_log_df(spark, []), topics)
    assert topics.read(TOPICS).isEmpty()


def test_latest_export_supersedes_previous_and_round_trips(spark, tmp_path):
    texts = ["a,b", '"', 'a\\"', "a\r\nb", "\n", "\ta ", "None", "😀", "#x", None]
    df = make_df(spark, "number int, text string", list(enumerate(texts)))
    folder = str(tmp_path / "export")
    delimited.export_csv(df.limit(1), folder)
    delimited.export_csv(df, folder)
    assert to_multiset(delimited.read_export(spark, folder, df.schema)) == to_multiset(
        df
    )


def test_export_preserves_existing_files(spark, tmp_path):
    folder = write_delivery(tmp_path, Kunde=b"keep")
    first_path, _ = (
        delimited.export_csv(spark.range(row_count), folder) for row_count in (1, 2)
    )
    assert (tmp_path / "Kunde.csv").read_bytes() == b"keep" and spark.read.csv(
        first_path, header=True
    ).count() == 1
