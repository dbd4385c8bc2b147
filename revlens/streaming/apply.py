"""Gateway requests applied, batch by batch, to standing contact, deal, ticket and event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import norm
from revlens.operators import gateway as ops
from revlens.operators.accounts import global_rank
from revlens.sources.feeds import Feeds
from revlens.sources.schemas import feed_schema
from revlens.sources.standing import Change, StandingTables, hashed_slices
from revlens.sources.store import cut_lineage

OUTCOMES, SEEN, REJECTS = "gateway_outcomes", "gateway_seen", "gateway_rejects"
MONTH, DAY = "trunc({}, 'month')", "to_date({})"


def open_contacts(tables: StandingTables, feeds: Feeds) -> None:
    """Fill the standing contacts from their feed, unless they are there already.

    They are sliced by e-mail, so that a batch reads only slices in which its
    own people may be.
    """
    if not tables.has("contacts"):
        contacts = feeds.contacts.withColumn("email_key", norm("email"))
        tables.create("contacts", contacts, "contact_id", hashed_slices(contacts, "email_key"), numbered=True)


def open_tables(tables: StandingTables, feeds: Feeds, events: bool = False) -> None:
    """Fill the standing tables from the feeds, unless they are there already.

    The ids of requests seen are sliced by day, deals, tickets and events by month.
    """
    open_contacts(tables, feeds)
    monthly = {"crm_deals": "created_at", "tickets": "created_at"} | ({"product_events": "ts"} if events else {})
    for name, time in monthly.items():
        if not tables.has(name):
            tables.create(name, getattr(feeds, name), feed_schema(name).fields[0].name, MONTH.format(time), numbered=True)
    rejects = ops.accept_requests(feeds.gateway_requests.limit(0)).rejects
    outcome = "target string, request_id long, ts timestamp, email string, known boolean, name string, stage string, amount decimal(18,2), applied long"
    for name, schema, slice_by in ((OUTCOMES, outcome, MONTH), (SEEN, "request_id long, ts timestamp", DAY), (REJECTS, rejects.schema, MONTH)):
        tables.open(name, schema, "request_id", slice_by.format("ts"))


def _numbered(rows: DataFrame, tables: StandingTables, table: str, key: str) -> DataFrame:
    """New rows with ids above every id that the table has held."""
    return global_rank(rows, key).withColumn(feed_schema(table).fields[0].name, F.col("_rank") + tables.top(table))


def as_table(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows with the columns of a table, in its types; columns they lack are NULL."""
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema))


def apply_requests(tables: StandingTables, requests: DataFrame, source: str, batch: int = 0) -> bool:
    """Apply one batch of the request log; false if the batch was applied before.

    Requests are routed against the contacts as they are now, those created by
    earlier batches included.  A request id that an earlier batch brought is
    skipped, so requests sent again change nothing.  Within a batch requests
    apply by ``ts``; a batch applies after all earlier ones.
    """
    if tables.finished(source, batch):
        return False
    copies = ops.first_copies(requests)
    copies = cut_lineage(copies.join(tables.read_slices_of(SEEN, copies).select("request_id"), "request_id", "left_anti"))
    loaded = ops.accept_requests(copies)
    accepted = cut_lineage(loaded.valid)

    people = accepted.where("route <> 'track'").select(F.col("email").alias("email_key")).distinct()
    near = tables.read_slices_of("contacts", people).join(people, "email_key", "left_semi")
    held = near.groupBy("email_key").agg(F.min_by(F.struct(*near.columns), F.struct("created_at", "contact_id")).alias("_c")).select("_c.*")
    held = cut_lineage(held)
    outcomes = cut_lineage(ops.request_outcomes(accepted, held.select(F.col("email_key").alias("email"))))

    staged = outcomes.where("target = 'contacts'").select(F.col("email").alias("email_key"), F.col("stage").alias("lifecycle_stage"), F.col("ts").alias("updated_at"))
    moved = held.drop("lifecycle_stage", "updated_at").join(staged, "email_key")
    first = accepted.where("route = 'signup'").groupBy("email").agg(F.min_by("request_id", F.struct("ts", "request_id")).alias("request_id"), F.min("ts").alias("created_at"))
    leads = ops.normalize_signup_leads(copies).valid.select("request_id", "first_name", "last_name", F.col("source").alias("raw_source"))
    created = first.join(leads, "request_id").withColumn("email_key", F.col("email")).join(staged, "email_key").join(held.select("email_key"), "email_key", "left_anti")
    created = _numbered(created, tables, "contacts", "email")
    contacts = as_table(moved, held).unionByName(as_table(created, held))

    opened = outcomes.where("target = 'deals'").join(held.select(F.col("email_key").alias("email"), "contact_id", "account_id"), "email", "left")
    opened = opened.select(
        "request_id", "contact_id", "account_id", F.col("name").alias("deal_name"), F.col("amount").cast("string").alias("amount"), F.col("stage").alias("deal_stage"),
        F.lit("newbusiness").alias("deal_type"), F.col("ts").alias("created_at"), F.date_add("ts", 30).alias("close_date"), F.col("ts").alias("updated_at"),
    )
    tickets = ops.triage_support_requests(copies).valid.join(accepted.select("request_id", "ts"), "request_id")
    tickets = tickets.withColumn("created_at", F.col("ts")).withColumn("updated_at", F.col("ts"))

    changes = [
        Change("contacts", contacts, gone=moved.select("contact_id", "email_key")),
        Change("crm_deals", as_table(_numbered(opened, tables, "crm_deals", "request_id"), tables.read("crm_deals"))),
        Change("tickets", as_table(_numbered(tickets, tables, "tickets", "request_id"), tables.read("tickets"))),
        Change(OUTCOMES, outcomes.withColumn("applied", F.lit(tables.commits()))),
        Change(SEEN, copies.select("request_id", "ts")),
        Change(REJECTS, loaded.rejects),
    ]
    if tables.has("product_events"):
        known = held.select("email").unionByName(created.select("email"))
        events = ops.route_actions(accepted, known).where("layer = 'product'").join(accepted.select("request_id", "ts"), "request_id")
        events = events.select(
            F.concat_ws(":", "request_id", "action").alias("_key"), F.col("email").alias("distinct_id"), F.col("action").alias("event"), "ts",
            F.col("ts").alias("received_at"), F.lit("live").alias("source"),
        )
        changes.append(Change("product_events", as_table(_numbered(events, tables, "product_events", "_key"), tables.read("product_events"))))
    return tables.commit(changes, source, batch)


def outcomes(tables: StandingTables) -> DataFrame:
    """Deals and tickets opened so far, and each contact's last stage set by the log."""
    rows = tables.read(OUTCOMES)
    last = rows.where("target = 'contacts'").groupBy("email").agg(F.max_by(F.struct(*rows.columns), F.struct("applied", "ts", "request_id")).alias("_r"))
    return rows.where("target <> 'contacts'").unionByName(last.select("_r.*")).drop("ts", "applied")
