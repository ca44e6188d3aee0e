"""Readers for the tables in a data folder or warehouse, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barkeep.schemas import RUN_TABLES, TABLES, to_ddl
from barkeep.storage import folders
from barkeep.storage.keyed_table import KeyedTable

_TABLE_SCHEMAS = TABLES | RUN_TABLES


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the declared columns of table `name` from a Parquet file, Parquet folder or warehouse table."""
    keyed_table = KeyedTable.at(spark, path)
    df = (
        keyed_table.read()
        if keyed_table
        else spark.read.schema(to_ddl(_TABLE_SCHEMAS[name])).parquet(path)
    )
    return df.select(*_TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class InputTables:
    spark: SparkSession
    folder: str

    @property
    def stocks(self) -> DataFrame:
        return self._read("stocks")

    @property
    def legacy_stocks(self) -> DataFrame:
        return self._read("legacy_stocks")

    @property
    def closes(self) -> DataFrame:
        return self._read("closes")

    @property
    def responses(self) -> DataFrame:
        return self._read("responses")

    @property
    def bar_writes(self) -> DataFrame:
        return self._read("bar_writes")

    @property
    def watchlists(self) -> DataFrame:
        return self._read("watchlists")

    @property
    def flow_runs(self) -> DataFrame:
        return self._read("flow_runs")

    @property
    def list_schedules(self) -> DataFrame:
        return self._read("list_schedules")

    @property
    def service_replies(self) -> DataFrame:
        return self._read("service_replies")

    def optional(self, name: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        return (
            self._read(name)
            if folders.exists(self.spark, f"{self.folder}/{name}.parquet")
            else None
        )

    def present(self) -> dict[str, DataFrame]:
        """Return the tables that exist in the folder, keyed by name."""
        children = folders.list_child_names(self.spark, self.folder)
        return {
            name: self._read(name)
            for name in _TABLE_SCHEMAS
            if f"{name}.parquet" in children
        }

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, f"{self.folder}/{name}.parquet")
