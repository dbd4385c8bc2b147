"""Streams over the product event feed.

All tables are sliced by day.  A micro-batch reads the days its own events
belong to, however late they are, and changes those days of the event ids seen
and of the result in one commit under its batch id.  A stream that stops at
any point goes on where its last commit ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import norm
from revlens.operators.health import feature_actions
from revlens.operators.identity import account_domains
from revlens.operators.product import ANONYMOUS
from revlens.sources.feeds import read_feed, stream_feed
from revlens.sources.standing import Change, StandingTables
from revlens.sources.store import cut_lineage
from revlens.streaming.run import run_available_now

EVENT_COLUMNS = ["event_id", "distinct_id", "event", "ts", "received_at", "properties", "source"]
PIECES = "distinct_id string, day date, first timestamp, last timestamp, events long"


def event_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Product events as a stream, in any order of arrival; the tables they go to drop repeated ids."""
    return stream_feed(spark, tables_dir, "product_events", max_files)


def gap_pieces(pieces: DataFrame, group: list[str], gap_seconds: int) -> DataFrame:
    """Pieces of activity (first, last, events) joined wherever no more than ``gap_seconds`` lie between them."""
    order = Window.partitionBy(*group).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("first") - F.unix_micros(reached) > gap_seconds * 1_000_000, F.lit(True))
    numbered = pieces.withColumn("_opens", opens.cast("int")).withColumn("_piece", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sums = (F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
    return numbered.groupBy(*group, "_piece").agg(*sums).drop("_piece")


class EventStreams:
    """Runs the event streams against one set of standing tables."""

    def __init__(self, spark: SparkSession, tables: StandingTables):
        self.spark = spark
        self.tables = tables

    def _run(self, name: str, stream: DataFrame, seen: str, changes: Callable[[DataFrame], list[Change]]) -> None:
        """Hand each batch's new events to ``changes``, and commit what it returns with them.

        ``seen`` is the table of the events known; ``event_id`` is its key, and
        its other columns are taken from the first copy received.
        """

        def handle(batch: DataFrame, number: int) -> None:
            if self.tables.finished(name, number):
                return
            first = batch.groupBy("event_id").agg(F.min_by(F.struct(*batch.columns), "received_at").alias("_e")).select("_e.*")
            first = cut_lineage(first)
            new = cut_lineage(first.join(self.tables.read_slices_of(seen, first).select("event_id"), "event_id", "left_anti"))
            self.tables.commit([Change(seen, new), *changes(new)], name, number)

        run_available_now(stream, handle, f"{self.tables.root}/checkpoints/{name}")

    def dedup(self, tables_dir: str, max_files: int | None = None) -> DataFrame:
        """Append each distinct event id once to the event table, as its first copy has it."""
        stream = event_stream(self.spark, tables_dir, max_files).select(*EVENT_COLUMNS)
        self.tables.open("events", stream.schema, "event_id", "to_date(ts)")
        self._run("dedup", stream, "events", lambda new: [])
        return self.tables.read("events")

    def daily_activity(self, tables_dir: str, max_files: int | None = None) -> DataFrame:
        """Events and distinct people per UTC day and event name, kept current per micro-batch."""
        stream = event_stream(self.spark, tables_dir, max_files).select(
            "event_id", "event", F.to_date("ts").alias("activity_date"), norm("distinct_id").alias("person"), "received_at"
        )
        self.tables.open("activity_events", stream.drop("received_at").schema, "event_id", "activity_date")
        self.tables.open("daily_activity", "activity_date date, event string, event_count long, people long", "activity_date", "activity_date")

        def recount(new: DataFrame) -> list[Change]:
            days = new.select("activity_date").distinct()
            known = self.tables.read_slices_of("activity_events", days).join(days, "activity_date", "left_semi")
            events = known.unionByName(new.drop("received_at"))
            people = F.count_distinct(F.when(F.col("person") != ANONYMOUS, F.col("person")))
            counts = events.groupBy("activity_date", "event").agg(F.count("*").alias("event_count"), people.alias("people"))
            return [Change("daily_activity", counts, gone=days)]

        self._run("daily", stream, "activity_events", recount)
        return self.tables.read("daily_activity")

    def sessions(self, tables_dir: str, gap_minutes: int = 30, max_files: int | None = None) -> DataFrame:
        """Sessions per person, split on gaps over ``gap_minutes``.

        The table keeps each person's sessions cut at midnight, so a batch
        changes its own days only; the cuts are mended when it is read.
        """
        gap = gap_minutes * 60
        stream = event_stream(self.spark, tables_dir, max_files).select("event_id", "ts", norm("distinct_id").alias("distinct_id"), "received_at")
        self.tables.open("session_events", "event_id long, ts timestamp", "event_id", "to_date(ts)")
        self.tables.open("session_pieces", PIECES, "day", "day")

        def extend(new: DataFrame) -> list[Change]:
            added = new.select("distinct_id", F.to_date("ts").alias("day"), F.col("ts").alias("first"), F.col("ts").alias("last"), F.lit(1).cast("long").alias("events"))
            days = added.select("distinct_id", "day").distinct()
            known = self.tables.read_slices_of("session_pieces", days)
            touched = known.join(days, ["distinct_id", "day"], "left_semi").unionByName(added)
            rest = known.join(days, ["distinct_id", "day"], "left_anti")
            return [Change("session_pieces", gap_pieces(touched, ["distinct_id", "day"], gap).unionByName(rest), gone=days.select("day").distinct())]

        self._run("sessions", stream.where(F.col("distinct_id") != ANONYMOUS), "session_events", extend)
        whole = gap_pieces(self.tables.read("session_pieces"), ["distinct_id"], gap)
        seconds = F.floor((F.unix_micros("last") - F.unix_micros("first")) / F.lit(1_000_000)).cast("bigint")
        return whole.select(
            "distinct_id", F.col("first").alias("session_start"), F.col("last").alias("last_event_at"), F.col("events").alias("event_count"), seconds.alias("duration_seconds")
        )

    def risk_alerts(self, tables_dir: str, days: int = 7, threshold: int = 5, max_files: int | None = None) -> DataFrame:
        """Per account and daily-sliding window of ``days`` days: alert counts above ``threshold``.

        The table keeps alerts per account and day; a batch changes its own
        days, and then every window that one of them is part of.
        """
        domains = account_domains(read_feed(self.spark, tables_dir, "accounts"))
        stream = feature_actions(event_stream(self.spark, tables_dir, max_files), "received_at")
        stream = stream.where(F.col("feature_action") == "latency_alert").join(domains, "domain").select("event_id", "domain", "ts", "received_at")
        self.tables.open("alert_events", "event_id long, ts timestamp", "event_id", "to_date(ts)")
        self.tables.open("alert_days", "day date, domain string, alerts long", "day", "day")
        self.tables.open("risk_alerts", "start date, domain string, alert_count long", "start", "start")

        def recount(new: DataFrame) -> list[Change]:
            added = cut_lineage(new.groupBy(F.to_date("ts").alias("day"), "domain").agg(F.count("*").alias("alerts")))
            starts = added.select(F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))).alias("start")).distinct()
            needed = starts.select(F.explode(F.sequence(F.col("start"), F.date_add("start", days - 1))).alias("day")).distinct()
            known = self.tables.read_slices_of("alert_days", needed)
            counts = cut_lineage(known.unionByName(added.select(*known.columns)).groupBy("day", "domain").agg(F.sum("alerts").alias("alerts")))
            windows = counts.select("domain", "alerts", F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))).alias("start"))
            sums = windows.join(starts, "start", "left_semi").groupBy("start", "domain").agg(F.sum("alerts").alias("alert_count"))
            touched = added.select("day").distinct()
            return [
                Change("alert_days", counts.join(touched, "day", "left_semi"), gone=touched),
                Change("risk_alerts", sums.where(F.col("alert_count") > threshold), gone=starts),
            ]

        self._run("risk_alerts", stream, "alert_events", recount)
        start = F.col("start").cast("timestamp").alias("window_start")
        return self.tables.read("risk_alerts").select("domain", start, F.date_add("start", days).cast("timestamp").alias("window_end"), "alert_count")
