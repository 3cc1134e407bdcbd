"""JDBC access to tables in a relational database, such as the operational database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class Database:
    """Reads and writes tables over JDBC. The JDBC driver must be on Spark's classpath.

    `options`, such as `user` and `password`, are passed to Spark's JDBC source. `connections` caps the connections
    per read or write. Writes are not transactional across tasks, so a retried append may create duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        self._spark = spark
        self._options = {
            "url": url,
            "fetchsize": "10000",
            "batchsize": "10000",
            **(options or {}),
        }
        self._connections = connections

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a full table, in parallel ranges if `split_by` names a numeric, date or timestamp partition column."""
        partition_options = {}
        if split_by:
            lower_bound, upper_bound = self.sql(
                f"SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}"
            ).first()
            if lower_bound is not None:
                partition_options = {
                    "partitionColumn": split_by,
                    "lowerBound": str(lower_bound),
                    "upperBound": str(upper_bound),
                    "numPartitions": self._connections,
                }
        return self._spark.read.load(
            format="jdbc", dbtable=table, **partition_options, **self._options
        )

    def sql(self, query: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self._spark.read.load(format="jdbc", query=query, **self._options)

    def replace(self, table: str, df: DataFrame) -> None:
        self._write(table, df, "overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(table, df, "append")

    def write_if_absent(self, table: str, df: DataFrame) -> None:
        self._write(table, df, "ignore")

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.save(
            format="jdbc",
            mode=mode,
            dbtable=table,
            numPartitions=self._connections,
            **self._options,
        )
