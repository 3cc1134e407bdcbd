"""End-to-end CLI tests, from delivered files to query results. The files and credentials are synthetic."""

from unittest.mock import patch

from lendhouse import schemas
from lendhouse.cli import main
from lendhouse.sources.delimited import read_export
from lendhouse.sources.topics import FolderTopics
from tests.support import (
    to_multiset,
    day,
    make_log_df,
    make_messages_df,
    parse_loan_events,
    make_transaction_message,
)

FILES = {
    "Bestand.csv": ";".join(schemas.STOCK_FILE.names)
    + "\n41;3;T;A;H;1987.0;Bühne;k;z;\n",
    "Katalog.csv": "ID_Bestand;Titel\n41;T\n",
    "Kunde.csv": ",".join(schemas.CUSTOMER_FILE.names)
    + "\n7,1,Ida,,Beispiel,Fr.,1067,Weg 5,,,,w,1.1.1990,,,,\n",
}
STAR_QUERY = """
    SELECT genre, age, postcode, duration_days
    FROM fact_loan JOIN dim_book USING (copy_id) JOIN dim_age USING (age_id) JOIN dim_location USING (location_id)
"""


def test_publish_deduplicate_refresh_and_query(spark, tmp_path):
    def run(command, *extra_args):
        assert main([*command.format(at=tmp_path).split(), *extra_args], spark) == 0

    for name, content in FILES.items():
        (tmp_path / name).write_text(content, encoding="latin-1")
    make_log_df(spark, parse_loan_events("L1 L1 R4")).write.parquet(
        str(tmp_path / "log")
    )
    warehouse_args = "--namespace cli_core --location {at}/core"

    run(
        "publish --delivery {at} --log {at}/log --namespace cli_source --topics {at}/raw"
    )
    run("deduplicate --topics {at}/raw --to-topics {at}/topics --progress {at}/copied")
    for as_of in ("2020-01-01", "2024-01-01"):
        file_args = "--stock-file {at}/Bestand.csv --customer-file {at}/Kunde.csv"
        run(
            f"refresh {warehouse_args} {file_args} --as-of {as_of} "
            + "--topics {at}/topics --progress {at}/consumed"
        )
    run(f"sql {warehouse_args} " + "--output {at}/answer", STAR_QUERY)

    assert to_multiset(
        spark.read.csv(str(tmp_path / "answer" / "export-1"), header=True)
    ) == {("Bühne", "34", "01067", "3"): 1}
    assert (
        spark.table("cli_core.loan_ledger").where("returned_at IS NOT NULL").count()
        == 1
    )
    assert spark.table("cli_source.Kunde").count() == 1


def test_ingest_continues_from_rebuilt_ledger_and_desk_reads_it(spark, tmp_path):
    def run(command):
        assert (
            main(
                f"{command} --namespace cli_desk --location {tmp_path}/tables".split(),
                spark,
            )
            == 0
        )

    for name, content in FILES.items():
        (tmp_path / name).write_text(
            content.replace("41;3;T;", '41;3;"T; U";'), encoding="latin-1"
        )
    make_log_df(
        spark,
        parse_loan_events("L1") + parse_loan_events("L2", copy_id=42, first_seq=1),
    ).write.parquet(str(tmp_path / "log"))
    messages = [make_transaction_message(row) for row in parse_loan_events("R4 L5")]
    messages[1] = (*messages[1][:-1], messages[1][-1].replace("Ein Titel", "T; U"))
    FolderTopics(spark, str(tmp_path / "topics")).publish(
        make_messages_df(spark, messages)
    )

    run(f"ledger --log {tmp_path}/log")
    file_args = (
        f"--stock-file {tmp_path}/Bestand.csv --customer-file {tmp_path}/Kunde.csv"
    )
    with patch("lendhouse.cli.Database") as mock_database:
        run(
            f"ingest {file_args} --topics {tmp_path}/topics --progress {tmp_path}/progress --also-to jdbc:example"
        )
    appended_counts = {
        name: df.count()
        for (name, df), _ in mock_database.return_value.append.call_args_list
    }
    assert appended_counts == {
        "customers": 1,
        "ratings": 0,
        "loan_events": 1,
        "fee_payments": 0,
        "rejects": 1,
    }
    run(f"desk --customer 7 --output {tmp_path}/out")
    run("recover")

    assert to_multiset(read_export(spark, str(tmp_path / "out")).select("copy_id")) == {
        ("42",): 1
    }
    assert to_multiset(spark.table("cli_desk.cycle_journal")) == {
        (1, "Transaktion", 0, 1, 2, 1, 0, 1): 1
    }
    assert to_multiset(
        spark.table("cli_desk.quarantine").select("seq", "is_resolved")
    ) == {(1, True): 1}


def test_pull_log_and_push_ledger_to_database(spark, tmp_path):
    (tmp_path / "options").write_text("user=nobody\npassword=made=up\n")
    warehouse_args = [
        "--namespace",
        "cli_mirror",
        "--location",
        str(tmp_path / "tables"),
    ]
    database_args = [
        "--database",
        "jdbc:mysql://database.example/library",
        "--jdbc-options",
        str(tmp_path / "options"),
    ]
    with patch("lendhouse.cli.Database") as mock_database:
        mock_database.return_value.read.return_value = make_log_df(
            spark, parse_loan_events("L1 R4")
        )
        main(["pull", "desk_log", *database_args, *warehouse_args], spark)
        main(
            ["ledger", "--log", str(tmp_path / "tables" / "desk_log"), *warehouse_args],
            spark,
        )
        main(["push", "loan_ledger", *database_args, *warehouse_args], spark)
    assert mock_database.call_args.args[2] == {"user": "nobody", "password": "made=up"}
    table_name, ledger_df = mock_database.return_value.replace.call_args.args
    assert (table_name, to_multiset(ledger_df.select("loaned_at", "returned_at"))) == (
        "loan_ledger",
        {(day(1), day(4)): 1},
    )


def test_lists_and_runs_predefined_queries(spark, odd_dir, capsys):
    main(["list"])
    assert "fact_loan: Rebuild the loan star" in capsys.readouterr().out
    main(["query", "fee_balances", "--data", odd_dir], spark)
    assert "amount_due" in capsys.readouterr().out


def test_store_saves_predefined_query_as_permanent_table(spark, odd_dir):
    for name in ("fee_balances", "core_copies"):
        main(["store", name, "--data", odd_dir, "--namespace", "cli_kept"], spark)
    permanent_tables = {
        table.name
        for table in spark.catalog.listTables("cli_kept")
        if not table.isTemporary
    }
    assert permanent_tables == {"fee_balances", "copies"}
