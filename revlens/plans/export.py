"""Export jobs: payloads for the analytics and ads services, delivery and its summary."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import export as ops
from revlens.operators import marketing
from revlens.sources.feeds import Feeds
from revlens.sources.store import TableStore


def export_event_batches(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Distinct product events packed into JSON batches of at most 100 records, written to a folder."""
    payloads = ops.batch_payloads(ops.event_records(Feeds(spark, tables_dir).product_events), "batch", size)
    return TableStore.for_run(spark, "export_event_batches").write_version("event_payloads", payloads)


def deliver_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-event and ad-conversion payloads sent from executors; one receipt per payload."""
    store = TableStore.for_run(spark, "deliver_payloads")
    f = Feeds(spark, tables_dir)
    events = store.write_version("event_payloads", ops.batch_payloads(ops.event_records(f.product_events), "batch"))
    ads = store.write_version(
        "conversion_payloads", ops.batch_payloads(ops.conversion_records(marketing.hash_ad_conversions(f.ad_conversions)), "data")
    )
    outbox = store.path("outbox")
    receipts = ops.deliver(events, ops.FolderTransport(f"{outbox}/product"), "product").unionByName(
        ops.deliver(ads, ops.FolderTransport(f"{outbox}/ads"), "ads")
    )
    return store.write_version("receipts", receipts)


def load_summary(spark: SparkSession, tables_dir: str, receipts: DataFrame | None = None) -> DataFrame:
    """Records attempted, delivered and failed, and batches sent, per exported layer.

    Summarises the ``receipts`` of an earlier delivery, and sends nothing then;
    without them the export runs first.
    """
    if receipts is None:
        receipts = deliver_payloads(spark, tables_dir)
    return ops.load_summary(receipts)


RESUMED_LAYERS = ("product_events", "ad_conversions")


def resume_exports(spark: SparkSession, tables_dir: str, store: TableStore, receiver: Callable[[str, str], None]) -> DataFrame:
    """One export run: send what no stored receipt shows as delivered, store a receipt per batch, summarise all runs.

    The first run packs the payloads and keeps them in ``store``, so their ids
    stay the same.  ``receiver`` takes a batch id and a body on the executors
    and raises if it refuses the batch; a batch sent again has the same id.
    """
    if not store.exists("payloads"):
        f = Feeds(spark, tables_dir)
        events = ops.fewest_payloads(ops.event_records(f.product_events), "batch")
        ads = ops.fewest_payloads(ops.conversion_records(marketing.hash_ad_conversions(f.ad_conversions)), "data")
        layers = [rows.withColumn("layer", F.lit(name)) for name, rows in zip(RESUMED_LAYERS, (events, ads))]
        store.write_version("payloads", layers[0].unionByName(layers[1]))
    pending = store.read("payloads")
    runs = len(store.segments("receipts"))
    if runs:
        pending = pending.join(store.read("receipts").where("status = 'delivered'").select("batch_id"), "batch_id", "left_anti")
    sent = [ops.deliver(pending.where(F.col("layer") == name), receiver, name) for name in RESUMED_LAYERS]
    store.append("receipts", sent[0].unionByName(sent[1]).withColumn("run", F.lit(runs + 1)))
    return ops.run_summary(store.read("receipts"), runs + 1, RESUMED_LAYERS)
