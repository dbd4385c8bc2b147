"""Export: JSON batch payloads, delivery from executors, and receipts.

Payloads are built without a global ordering: the rows of a day are hashed
into shards whose number grows with that day's rows, numbered inside their
shard, and cut into groups of at most ``size`` records, so every group
gathered is bounded.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import jsonx

RECEIPT_SCHEMA = (
    "batch_id string, layer string, record_count int, status string, error string, delivered_at timestamp"
)


def event_records(events: DataFrame) -> DataFrame:
    """Distinct product events as analytics records: (key, day, record struct)."""
    e = events.dropDuplicates(["event_id"])
    obj = jsonx.parse_object("properties")
    props = F.coalesce(obj, F.parse_json(F.lit("{}")))
    record = F.struct(
        F.col("event").alias("event"),
        F.col("distinct_id").alias("distinct_id"),
        props.alias("properties"),
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
    )
    return e.select(F.col("event_id").cast("string").alias("_key"), F.to_date("ts").alias("_day"), record.alias("_record"))


def batch_payloads(records: DataFrame, envelope: str, size: int = 100, rows_per_shard: int = 50_000) -> DataFrame:
    """Pack (key, day, record) rows into JSON bodies ``{envelope: [records]}`` of at most ``size`` records.

    ``batch_id`` is a hash of the body: stable across reruns of the same
    input, and usable as the idempotency key of the delivery.  A payload holds
    records of one day, so the payloads of earlier days stay as they are when
    later days arrive.
    """
    # One row per day: small at any number of records.
    days = records.groupBy(F.col("_day").alias("_of")).agg(F.ceil(F.count("*") / rows_per_shard).alias("_shards"))
    sharded = records.join(F.broadcast(days), F.col("_day").eqNullSafe(F.col("_of"))).withColumn("_shard", F.pmod(F.xxhash64("_key"), "_shards"))
    w = Window.partitionBy("_day", "_shard").orderBy("_key")
    numbered = sharded.withColumn("_group", F.floor((F.row_number().over(w) - 1) / size))
    grouped = numbered.groupBy("_day", "_shard", "_group").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_key"), F.to_json("_record").alias("_json")))).alias("_items")
    )
    return _payloads(grouped, envelope)


def _payloads(grouped: DataFrame, envelope: str) -> DataFrame:
    """One JSON body per row of ``_items`` (key, JSON text), named by its hash."""
    body = F.concat(
        F.lit(json.dumps(envelope) .join(["{", ":["])),
        F.array_join(F.transform("_items", lambda x: x["_json"]), ","),
        F.lit("]}"),
    )
    return grouped.select(
        F.substring(F.sha2(body, 256), 1, 32).alias("batch_id"),
        F.size("_items").cast("int").alias("record_count"),
        body.alias("body"),
    )


def fewest_payloads(records: DataFrame, envelope: str, size: int = 100, buckets: int = 256) -> DataFrame:
    """Like ``batch_payloads``, with every payload of a day but its last one full.

    Records are numbered through the day without sorting it in one task: they
    are sorted in hash buckets, and each bucket starts where those before it end.
    """
    bucketed = records.withColumn("_bucket", F.pmod(F.xxhash64("_key"), F.lit(buckets)))
    before = Window.partitionBy("_day").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucketed.groupBy("_day", "_bucket").agg(F.count("*").alias("_rows"))
    starts = starts.select(F.col("_day").alias("_of"), F.col("_bucket").alias("_in"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = bucketed.join(starts, F.col("_day").eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_in")))
    place = F.col("_start") + F.row_number().over(Window.partitionBy("_day", "_bucket").orderBy("_key")) - 1
    grouped = numbered.withColumn("_group", F.floor(place / size)).groupBy("_day", "_group")
    return _payloads(grouped.agg(F.sort_array(F.collect_list(F.struct(F.col("_key"), F.to_json("_record").alias("_json")))).alias("_items")), envelope)


class FolderTransport:
    """Delivers each payload as ``<folder>/<batch_id>.json`` through pyarrow's file systems.

    Works with any URI pyarrow understands (local, HDFS, S3, GCS); writing the
    same batch id again replaces the file with the same content, so retries
    are idempotent.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch_id: str, body: str) -> None:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(root, recursive=True)
        with filesystem.open_output_stream(f"{root}/{batch_id}.json") as out:
            out.write(body.encode("utf-8"))


def deliver(payloads: DataFrame, transport: Callable[[str, str], None], layer: str) -> DataFrame:
    """Send every payload from the executors; one receipt per payload, failures included.

    A failing payload becomes a ``failed`` receipt with the error and the
    others continue.  Under task retry a payload may be sent twice; the
    batch id is its idempotency key.
    """

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            rows = []
            for batch_id, count, body in zip(pdf["batch_id"], pdf["record_count"], pdf["body"]):
                try:
                    json.loads(body)
                    transport(batch_id, body)
                    status, error = "delivered", None
                except Exception as exc:
                    status, error = "failed", f"{type(exc).__name__}: {exc}"
                rows.append((batch_id, layer, int(count), status, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(rows, columns=["batch_id", "layer", "record_count", "status", "error", "delivered_at"])

    return payloads.select("batch_id", "record_count", "body").mapInPandas(send, RECEIPT_SCHEMA)


def load_summary(receipts: DataFrame) -> DataFrame:
    """Per layer: records attempted, delivered and failed, and batches sent."""
    delivered = F.col("status") == "delivered"
    return receipts.groupBy("layer").agg(
        F.sum("record_count").cast("bigint").alias("records_attempted"),
        F.sum(F.when(delivered, F.col("record_count")).otherwise(0)).cast("bigint").alias("records_delivered"),
        F.sum(F.when(~delivered, F.col("record_count")).otherwise(0)).cast("bigint").alias("records_failed"),
        F.count(F.lit(1)).alias("batches_sent"),
        F.count_if(~delivered).alias("batches_failed"),
    )


def conversion_records(hashed: DataFrame) -> DataFrame:
    """Hashed ad conversions as server-side event records: (key, day, record struct)."""
    record = F.struct(
        F.col("event_name").alias("event_name"),
        F.unix_seconds("event_at").alias("event_time"),
        F.col("action_source").alias("action_source"),
        F.struct("em", "ph", "fn", "ln").alias("user_data"),
        F.struct(F.col("value").cast("double").alias("value"), "currency").alias("custom_data"),
        F.col("event_id").alias("event_id"),
    )
    return hashed.select(F.col("event_id").alias("_key"), F.to_date("event_at").alias("_day"), record.alias("_record"))


def run_summary(receipts: DataFrame, runs: int, layers: tuple[str, ...]) -> DataFrame:
    """Batches sent and records attempted, delivered and failed per run (from 1) and layer; zeros where nothing was sent."""
    grid = receipts.sparkSession.range(1, runs + 1).select(F.col("id").cast("int").alias("run"), F.explode(F.array(*map(F.lit, layers))).alias("layer"))
    delivered = F.col("status") == "delivered"
    sums = receipts.groupBy("run", "layer").agg(
        F.count("*").alias("batches"),
        F.sum("record_count").alias("attempted"),
        F.sum(F.when(delivered, F.col("record_count"))).alias("delivered"),
        F.sum(F.when(~delivered, F.col("record_count"))).alias("failed"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("batches", "attempted", "delivered", "failed")]
    return grid.join(sums, ["run", "layer"], "left").select("run", "layer", *counts)
