"""Reading the raw feeds.

Each feed is one dataset under a tables folder, stored as Parquet, JSON lines
or CSV.  Feeds are read with their declared schema (no inference, so a
drifted file fails loudly instead of silently changing types); zone-less
times become ``timestamp`` in UTC.  Column pruning and filter pushdown reach
the scan because the cast is a plain projection above it.

JSON and CSV exports can hold lines that do not fit the schema; those are
read in permissive mode into a corrupt-record column and set aside with a
reason by ``read_layer``, together with rows that lack their key.
``scan_table`` is the projected, filtered read of a catalog table, a file
dataset or a database table over JDBC.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType, TimestampNTZType

from revlens.sources.loaders import Loaded
from revlens.sources.schemas import feed_schema

FORMATS = ("parquet", "json", "csv")
CORRUPT = "_corrupt_record"


def use_utc(spark: SparkSession) -> None:
    """Feeds carry UTC wall-clock times; dates and windows are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def feed_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(tables_dir, f"{name}.{fmt}")


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``timestamp_ntz`` column to ``timestamp`` (session zone UTC)."""
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_feed(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One feed with its declared schema and UTC timestamps.

    For JSON and CSV this is the readable part of the export; ``read_layer``
    also returns the lines that were set aside.
    """
    if fmt == "parquet":
        use_utc(spark)
        raw = spark.read.schema(feed_schema(name)).parquet(feed_path(tables_dir, name))
        return as_utc_timestamps(raw)
    return read_layer(spark, name, feed_path(tables_dir, name, fmt), fmt).valid


def feed_key(name: str) -> str:
    """The feed's own id column, which every row must carry."""
    return feed_schema(name).fields[0].name


def _nested(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]


def read_layer(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> Loaded:
    """One layer's export in its declared schema, as (valid, rejects).

    Parquet files carry their own types, so only rows without their key are
    rejected.  JSON lines and CSV (with a header) are read in permissive
    mode: a line that is not a record or holds a value of the wrong type is
    rejected as ``malformed record`` with its text in ``_corrupt_record``.
    CSV has no nested values, so feeds with arrays or structs are refused in
    that format.  The split looks at every declared column; both halves are
    meant to be written whole, as the loading jobs do.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    use_utc(spark)
    schema = feed_schema(name)
    key = feed_key(name)
    if fmt == "parquet":
        rows = as_utc_timestamps(spark.read.schema(schema).parquet(path))
        missing = F.when(F.col(key).isNull(), F.lit(f"missing {key}"))
        tagged = rows.withColumn("reason", missing)
        return Loaded(tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull()))
    if fmt == "csv" and _nested(schema):
        raise ValueError(f"{name} has nested columns {_nested(schema)}; CSV cannot carry them")
    reader = (
        spark.read.schema(StructType(schema.fields + [StructField(CORRUPT, StringType())]))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
    )
    if fmt == "csv":
        reader = reader.options(
            header="true", multiLine="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
        )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    rows = as_utc_timestamps(reader.format(fmt).load(path))
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed record")).when(
        F.col(key).isNull(), F.lit(f"missing {key}")
    )
    tagged = rows.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason", CORRUPT)
    return Loaded(valid, tagged.where(F.col("reason").isNotNull()))


def scan_table(
    spark: SparkSession,
    source: str,
    columns: Sequence[str],
    where: Column | str | None = None,
    *,
    fmt: str | None = None,
    jdbc: dict | None = None,
) -> DataFrame:
    """Projected, filtered read of one table.

    ``source`` is a catalog table or view, or with ``fmt`` a file dataset
    (``parquet``, ``orc``, ``json``...), or with ``jdbc`` a database table.
    ``jdbc`` holds ``url`` and optionally ``partition_column``,
    ``lower_bound``, ``upper_bound`` and ``num_partitions`` (a parallel read
    split on that column across executors), ``fetch_size`` and any driver
    properties (``user``, ``password``, ``driver``).  The projection and the
    filter are pushed into the scan: Parquet and ORC skip columns and row
    groups, and JDBC sends them to the database as its query.
    """
    if jdbc is not None:
        opts = dict(jdbc)
        reader = spark.read.format("jdbc").option("url", opts.pop("url")).option("dbtable", source)
        split = [opts.pop(k, None) for k in ("partition_column", "lower_bound", "upper_bound", "num_partitions")]
        if any(v is not None for v in split):
            if any(v is None for v in split):
                raise ValueError("a partitioned JDBC read needs partition_column, lower_bound, upper_bound and num_partitions")
            for opt, v in zip(("partitionColumn", "lowerBound", "upperBound", "numPartitions"), split):
                reader = reader.option(opt, str(v))
        if "fetch_size" in opts:
            reader = reader.option("fetchsize", str(opts.pop("fetch_size")))
        for k, v in opts.items():
            reader = reader.option(k, str(v))
        table = reader.load()
    elif fmt is not None:
        table = spark.read.format(fmt).load(source)
    else:
        table = spark.table(source)
    if where is not None:
        table = table.where(where)
    return table.select(*columns)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_feed(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A feed read as a stream of files, with the same declared schema.

    A feed stored as a folder is streamed file by file; a feed stored as one
    file is picked out of its tables folder with a file-name filter.
    """
    use_utc(spark)
    reader = spark.readStream.schema(feed_schema(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = feed_path(tables_dir, name)
    if not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = tables_dir
    return as_utc_timestamps(reader.parquet(path))


class Feeds:
    """Lazy access to every feed of one tables folder: ``Feeds(spark, d).accounts``.

    ``fmt`` names the format the feeds are stored in (``<feed>.<fmt>``).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_feed(self.spark, self.tables_dir, name, self.fmt)

    def layer(self, name: str) -> Loaded:
        """The feed as (valid, rejects), with unreadable lines and keyless rows set aside."""
        return read_layer(self.spark, name, feed_path(self.tables_dir, name, self.fmt), self.fmt)
