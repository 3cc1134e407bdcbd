"""Recover quarantined messages from the rejects table."""

from pyspark.sql import DataFrame

from lendhouse.operators import cleansing
from lendhouse.operators.messages import TRANSACTIONS
from lendhouse.schemas import RECOVERED_TRANSACTIONS, REJECTS
from lendhouse.sources.warehouse import Warehouse

QUARANTINE = "quarantine"


def recover_transactions(warehouse: Warehouse, inventory: DataFrame) -> DataFrame:
    """Append transactions rejected only for a semicolon in the title to the recovered table, and return that table.

    The `quarantine` view lists every reject with an `is_resolved` flag. The flag is derived from the recovered rows,
    so a single write both stores them and marks them resolved. A rerun processes only unresolved rejects.
    """
    warehouse.ensure(RECOVERED_TRANSACTIONS)
    warehouse.refresh(REJECTS.name)
    warehouse.spark.sql(f"""
        CREATE OR REPLACE VIEW {warehouse.qualified(QUARANTINE)} AS
        SELECT rejects.*, recovered.seq IS NOT NULL AS is_resolved
        FROM {warehouse.qualified(REJECTS.name)} AS rejects
        LEFT JOIN {warehouse.qualified(RECOVERED_TRANSACTIONS.name)} AS recovered
            ON rejects.seq = recovered.seq AND rejects.topic = '{TRANSACTIONS.topic}'
        """)
    unresolved = warehouse.read(QUARANTINE).where("NOT is_resolved")
    warehouse.append(
        RECOVERED_TRANSACTIONS, cleansing.recovered_transactions(unresolved, inventory)
    )
    return warehouse.read(RECOVERED_TRANSACTIONS.name)
