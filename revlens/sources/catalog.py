"""Feeds and results as tables of the session's catalog."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.feeds import as_utc_timestamps, feed_path, scan_table, use_utc
from revlens.sources.schemas import feed_schema
from revlens.sources.store import store_root


def feeds_database(spark: SparkSession, tables_dir: str) -> str:
    """Database that belongs to one folder of feeds; made if the catalog lacks it, under the shared folder."""
    name = f"revlens_{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}"
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE {name} LOCATION '{store_root(spark)}/revlens/{name}-{uuid.uuid4().hex[:12]}'")
    return name


class CatalogFeeds:
    """Feeds as catalog tables over their files: ``CatalogFeeds(spark, folder).accounts``.

    A feed is registered with its declared schema when it is first read; its
    files stay where they are, so new files of a feed are read next time.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.database = feeds_database(spark, tables_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table, schema = f"{self.database}.{name}", feed_schema(name)
        if self.spark.catalog.tableExists(table):
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.catalog.createTable(table, path=feed_path(self.tables_dir, name), source="parquet", schema=schema)
        return as_utc_timestamps(scan_table(self.spark, table, schema.names))


def overwrite_partitions(rows: DataFrame, table: str, partition: str) -> DataFrame:
    """Replace the partitions of a catalog table that ``rows`` fall into, and return the table; it is made if missing."""
    spark = rows.sparkSession
    rows = rows.select(*(c for c in rows.columns if c != partition), partition).repartition(partition)
    if spark.catalog.tableExists(table):
        rows.write.mode("overwrite").insertInto(table)
    else:
        # Kept with the table, the option holds for every later overwrite.
        rows.write.partitionBy(partition).format("parquet").option("partitionOverwriteMode", "dynamic").saveAsTable(table)
    return spark.table(table)
