"""Reading the standard tables of a load: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the customer workload: the relational source, its change feed, and the loader's own
# staging, entity, change-log, dead-letter and run tables.
SOURCE_TABLES = ("src_region", "src_nation", "cust_source", "order_source", "cust_feed")
LOADER_TABLES = ("stage_rows", "entity_store", "change_log", "dead_letter", "run_ledger")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
