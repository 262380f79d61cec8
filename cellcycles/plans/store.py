"""A catalog database of Parquet tables with declared schemas.

Writes match columns by name and keep the declared order.  Every write goes to
a new folder under the store location (by default the session's warehouse), and
the table is pointed at it only once it is complete.  So a failed write leaves
the old rows, jobs that write the same table don't disturb each other, and a
store reads what it has written itself, whatever others have written since.
Rows are counted while they are written, so asking for their number later reads nothing.
Replaced folders stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellcycles.schemas import ALL_TABLES, columns

DEFAULT_DATABASE = "battery"


class Store:
    """Tables of one catalog database stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str | None = None, database: str = DEFAULT_DATABASE):
        self.spark = spark
        self.database = database
        if location is None:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            location = f"{warehouse.rstrip('/')}/{database}.db"
        self.location = location.rstrip("/")
        self.written: dict[str, str] = {}
        self.rows_written: dict[str, int] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def base_location(self, table: str) -> str:
        return f"{self.location}/{table.lower()}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def _new_location(self, table: str) -> str:
        return f"{self.base_location(table)}/{uuid.uuid4().hex[:12]}"

    def _switch(self, table: str, location: str, rows: int) -> DataFrame:
        """Point the table at a complete folder of so many rows, and return the rows there."""
        tier, ddl = ALL_TABLES[table]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet "
            f"LOCATION '{location}' TBLPROPERTIES ('quality' = '{tier}')"
        )
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.name(table))
        self.written[table], self.rows_written[table] = location, rows
        return self.read(table)

    def declare(self, table: str) -> None:
        """Create or reset a table: declared schema, tier property, no rows."""
        empty = self.spark.createDataFrame([], ALL_TABLES[table][1])
        location = self._new_location(table)
        empty.write.parquet(location)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self._switch(table, location, 0)

    def ensure(self, table: str) -> None:
        if not self.exists(table):
            self.declare(table)

    def read(self, table: str) -> DataFrame:
        """The rows that this store has written last, or else those of the catalog's table."""
        if table in self.written:
            return self.spark.read.schema(ALL_TABLES[table][1]).parquet(self.written[table])
        return self.spark.table(self.name(table))

    def count(self, table: str) -> int:
        """Number of rows that ``read`` returns, as counted when this store wrote them."""
        return self.rows_written[table] if table in self.written else self.read(table).count()

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table's rows with ``df``, matching columns by name; returns the rows written."""
        fields = StructType.fromDDL(ALL_TABLES[table][1]).fields
        location = self._new_location(table)
        counted = Observation()
        rows = df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in fields))
        rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(location)
        return self._switch(table, location, counted.get["rows"])

    def append(self, table: str, df: DataFrame) -> None:
        self.ensure(table)
        self.written.pop(table, None)
        df.select(*columns(table)).write.insertInto(self.name(table), overwrite=False)

    def current_location(self, table: str) -> str:
        rows = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
            .where(F.col("col_name") == "Location")
            .select("data_type")
            .collect()
        )
        return rows[0][0].rstrip("/")

    def compact(self, table: str) -> int:
        """Rewrite a table into fewer, evenly sized files; returns its row count.

        The copy goes to a new folder beside the table's and is checked to hold
        the same number of rows before the table is switched to it.  Any
        failure leaves the table on its old files.  Nothing is deleted: the
        previous folder stays until its owner removes it.
        """
        target = self._new_location(table)
        before = self.count(table)
        self.read(table).hint("rebalance").write.mode("errorifexists").parquet(target)
        written = self.spark.read.parquet(target).count()
        if written != before:
            raise RuntimeError(f"compaction of {table} wrote {written} rows, expected {before}")
        self._switch(table, target, written)
        return written
