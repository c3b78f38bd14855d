"""Typed, stored tables in the Spark catalog, kept as Parquet under one shared folder.

The store declares the two hospital tables and the dependency of bills on patients. Parquet tables
accept no key constraints and no row deletes, so keys are checked by the constraint operators before
any write, and a replace of a parent first empties the tables that depend on it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.schemas import BILLING_DDL, PATIENTS_DDL

HOSPITAL_DDL = {"patients": PATIENTS_DDL, "billing": BILLING_DDL}
HOSPITAL_DEPENDENTS = {"patients": ["billing"], "billing": []}


class TableExistsError(RuntimeError):
    pass


@dataclass
class TableStore:
    """A catalog database of Parquet tables located under ``root``."""

    spark: SparkSession
    root: str
    database: str = "hospital"
    ddl: dict[str, str] = field(default_factory=lambda: dict(HOSPITAL_DDL))
    dependents: dict[str, list[str]] = field(default_factory=lambda: dict(HOSPITAL_DEPENDENTS))

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def create_tables(self) -> None:
        """Create the database and every declared table if absent; running it again changes nothing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root.rstrip('/')}/_db'")
        for name, ddl in self.ddl.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl}) USING parquet LOCATION '{self.location(name)}'"
            )

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def publish(self, df: DataFrame, name: str) -> None:
        """Make ``df`` the table's content: written to a folder of its own, then switched to in one step.

        A stop before the switch leaves the table as it was, and ``df`` may be computed from the table
        itself. Earlier versions stay in their folders until the store's owner clears them.
        """
        schema = self.read(name).schema
        path = f"{self.location(name)}-{uuid.uuid4().hex[:12]}"
        df.select([F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.qualified(name))

    def truncate(self, name: str) -> None:
        """Empty a table, keeping its definition."""
        self.publish(self.read(name).limit(0), name)

    def load(self, df: DataFrame, name: str, mode: str = "replace") -> None:
        """Load rows by column name, in table order.

        ``replace`` empties the dependent tables, then replaces this one (definition kept);
        ``append`` adds the rows; ``fail`` raises before writing anything when the table exists.
        Appended rows must not be computed from the table itself; stage them first if they are.
        """
        if mode not in ("replace", "append", "fail"):
            raise ValueError(f"unknown load mode: {mode}")
        if mode == "fail":
            if self.exists(name):
                raise TableExistsError(f"table {self.qualified(name)} already exists")
            self.create_tables()
        if not self.exists(name):
            self.create_tables()
        ordered = df.select(self.read(name).columns)
        if mode == "replace":
            for child in self.dependents.get(name, []):
                if self.exists(child):
                    self.truncate(child)
            self.publish(ordered, name)
        else:
            ordered.write.insertInto(self.qualified(name), overwrite=False)

    def row_counts(self) -> DataFrame:
        """Row count of each declared table, as (table_name, row_count)."""
        parts = [
            self.read(name).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            for name in self.ddl
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
