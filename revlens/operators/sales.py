"""Sales: calls, transcripts, deals, contacts and lead sources."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numbers import MONEY, amount_text, money_sum, ratio
from revlens.functions.text import WS, event_domain, norm, norm_name, strip
from revlens.operators.accounts import CLOSED_STAGES, lookup, speaking_accounts
from revlens.operators.timeline import asof_attach
from revlens.sources.store import cut_lineage

# Deal stage derived from the call type.
CALL_STAGES = {
    "discovery": "Qualified Lead",
    "demo": "Demo Scheduled",
    "follow_up": "Proposal Sent",
    "negotiation": "Negotiation",
    "closing": "Closed Won",
}
# Objections that block a deal (exact case), and what they force per call type.
BLOCKING_OBJECTIONS = ("GCP", "SOC 2")
LOST_CALL_TYPES = ("negotiation", "closing")
STALLED_CALL_TYPES = ("discovery", "demo", "follow_up")
CLOSED_LOST_STEP = "No action — closed lost"


def resolved_outcome(objection: F.Column, call_type: F.Column, outcome: F.Column) -> F.Column:
    blocked = F.lit(False)
    for phrase in BLOCKING_OBJECTIONS:
        blocked = blocked | F.coalesce(objection.contains(phrase), F.lit(False))
    return (
        F.when(blocked & call_type.isin(*LOST_CALL_TYPES), "closed_lost")
        .when(blocked & call_type.isin(*STALLED_CALL_TYPES), "stalled")
        .otherwise(outcome)
    )


def resolve_call_outcomes(calls: DataFrame) -> DataFrame:
    """Deal stage from call type; blocking objections force closed_lost or stalled."""
    outcome = resolved_outcome(F.col("objection_raised"), F.col("call_type"), F.col("outcome"))
    return calls.select(
        "call_id",
        lookup(CALL_STAGES, F.col("call_type"), "Unknown").alias("derived_stage"),
        outcome.alias("resolved_outcome"),
        F.when(outcome == "closed_lost", CLOSED_LOST_STEP).otherwise(F.col("next_step")).alias("next_step"),
    )


def call_summary(calls: DataFrame) -> DataFrame:
    """Calls per outcome plus a total row (outcome NULL), with sorted distinct call types and reps."""
    agg = calls.rollup("outcome").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sort_array(F.collect_set("call_type")).alias("call_types"),
        F.sort_array(F.collect_set("rep_name")).alias("reps"),
        F.grouping_id().alias("_g"),
    )
    return agg.select(F.when(F.col("_g") == 0, F.col("outcome")).alias("outcome"), "calls", "call_types", "reps")


def revenue_lost_by_objection(calls: DataFrame, deals: DataFrame) -> DataFrame:
    """Lost or stalled deals and their value per objection of the deal's latest call."""
    linked = calls.where(F.col("deal_id").isNotNull()).join(
        deals.select("deal_id", "amount"), "deal_id", "left_semi"
    )
    latest = linked.groupBy("deal_id").agg(
        F.max_by(F.struct("objection_raised", "call_type", "outcome"), F.struct("call_date", "call_id")).alias("_c")
    )
    outcome = resolved_outcome(F.col("_c.objection_raised"), F.col("_c.call_type"), F.col("_c.outcome"))
    lost = latest.where(outcome.isin("closed_lost", "stalled")).join(deals.select("deal_id", "amount"), "deal_id")
    return lost.groupBy(F.col("_c.objection_raised").alias("objection")).agg(
        F.count(F.lit(1)).alias("deals"), money_sum(amount_text("amount")).alias("lost_value")
    )


def transcript_turns(calls: DataFrame) -> DataFrame:
    """Speaker turns of each transcript, with the rep's turns marked and words counted."""
    lines = calls.where(F.col("transcript").isNotNull()).select(
        "call_id", "rep_name", F.posexplode(F.split("transcript", "\n")).alias("_pos", "_line")
    ).where(strip("_line") != "")
    w = Window.partitionBy("call_id").orderBy("_pos")
    has_colon = F.col("_line").contains(": ")
    head = F.when(has_colon, F.substring_index("_line", ": ", 1))
    rest = F.when(has_colon, F.expr("substr(_line, instr(_line, ': ') + 2)")).otherwise(F.col("_line"))
    # The company begins at the first bracket, so it may hold brackets itself.
    with_company = r"^([^(]*)\((.*)\)\s*$"
    named = head.rlike(with_company)
    speaker_raw = F.when(named, F.regexp_extract(head, with_company, 1)).otherwise(head)
    company = F.when(named, strip(F.regexp_extract(head, with_company, 2)))
    text = strip(rest)
    speaker = strip(speaker_raw)
    return lines.select(
        "call_id",
        F.row_number().over(w).cast("int").alias("turn"),
        speaker.alias("speaker"),
        company.alias("company"),
        F.coalesce(speaker == strip("rep_name"), F.lit(False)).alias("is_rep"),
        text.alias("turn_text"),
        F.when(text == "", 0).otherwise(F.size(F.split(text, rf"(?U){WS}+"))).cast("int").alias("words"),
    )


def call_phrases(calls: DataFrame) -> DataFrame:
    """The known phrases: distinct stored objections and buying signals, trimmed."""
    obj = calls.select(F.lit("objection").alias("kind"), strip("objection_raised").alias("phrase"))
    sig = calls.select(F.lit("buying_signal").alias("kind"), strip("buying_signal").alias("phrase"))
    return obj.unionByName(sig).where(F.col("phrase").isNotNull()).distinct()


#: Phrases in one automaton, which every task holds; more phrases take several passes over the transcripts.
PHRASES_AT_ONCE = 200_000


def extract_call_signals(calls: DataFrame, phrases: DataFrame | None = None, at_once: int = PHRASES_AT_ONCE) -> DataFrame:
    """Which known phrases each transcript contains, ignoring case."""
    phrases = (call_phrases(calls) if phrases is None else phrases).where(F.col("phrase") != "")
    lowered = cut_lineage(phrases.select("kind", "phrase", F.lower("phrase").alias("sought")).distinct())
    sought = lowered.select("sought").distinct()
    parts = -(-sought.count() // at_once)
    texts = calls.where(F.col("transcript").isNotNull()).select("call_id", F.lower("transcript").alias("text"))
    found = texts.select("call_id", F.col("text").alias("sought")).limit(0)
    for part in range(parts):
        words = [r["sought"] for r in sought.where(F.pmod(F.xxhash64("sought"), F.lit(parts)) == part).collect()]
        if words:
            found = found.unionByName(contained_words(texts, words))
    return found.join(lowered, "sought").select("call_id", "kind", "phrase").distinct()


def contained_words(texts: DataFrame, words: list[str]) -> DataFrame:
    """Which of ``words`` each text contains: (call_id, sought).

    All words are looked for at once, in one run over the text, by an
    Aho-Corasick automaton that each task builds.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for word in shared.value:
            automaton.add_word(word, word)
        automaton.make_automaton()
        for batch in batches:
            hits = [(call, word) for call, text in zip(batch["call_id"], batch["text"]) for word in {word for _, word in automaton.iter(text)}]
            yield pd.DataFrame(hits, columns=["call_id", "sought"])

    return texts.mapInPandas(search, "call_id long, sought string")


def deal_stage_metrics(deals: DataFrame) -> DataFrame:
    """Deals and value per stage and overall, average size and days to close."""
    d = deals.select(
        "deal_stage",
        amount_text("amount").alias("value"),
        F.when(F.col("deal_stage").isin(*CLOSED_STAGES), F.datediff("close_date", F.to_date("created_at"))).alias("_days"),
    )
    agg = d.rollup("deal_stage").agg(
        F.count(F.lit(1)).alias("deals"),
        money_sum("value").alias("total_value"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.avg(F.col("_days").cast("double")).alias("avg_days_to_close"),
        F.grouping_id().alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 0, F.col("deal_stage")).alias("deal_stage"), "deals", "total_value", "avg_value", "avg_days_to_close"
    )


BUYER_TITLES = ("CISO",)


def deals_missing_buyer(deals: DataFrame, contacts: DataFrame, titles=BUYER_TITLES) -> DataFrame:
    """Open deals whose account has no contact with a buyer title."""
    wanted = [t.lower().strip() for t in titles]
    buyers = contacts.where(norm("job_title").isin(*wanted) & F.col("account_id").isNotNull()).select("account_id").distinct()
    open_deals = deals.where(
        ~F.coalesce(F.col("deal_stage").isin(*CLOSED_STAGES), F.lit(False)) & F.col("account_id").isNotNull()
    )
    return open_deals.join(buyers, "account_id", "left_anti").select("deal_id", "account_id", "deal_stage")


def email_influence(deals: DataFrame, contacts: DataFrame, touches: DataFrame) -> DataFrame:
    """Win rate of closed deals with and without an e-mail touch while open.

    The touch test is a semi-join on the person's e-mail (an equality key)
    with the time range as an extra condition.
    """
    closed = deals.where(F.col("deal_stage").isin(*CLOSED_STAGES)).select(
        "deal_id", "contact_id", "deal_stage", "created_at", "close_date"
    )
    people = contacts.select("contact_id", norm("email").alias("_email")).dropDuplicates(["contact_id"])
    d = closed.join(people, "contact_id", "left")
    t = touches.where(F.col("channel") == "email").select(norm("email").alias("_email"), "touched_at").where(
        F.col("_email").isNotNull()
    )
    until = F.col("close_date").cast("timestamp") + F.expr("INTERVAL 1 DAY")
    cond = (d["_email"] == t["_email"]) & (t["touched_at"] >= d["created_at"]) & (t["touched_at"] <= until)
    touched = d.join(t, cond, "left_semi").select("deal_id").withColumn("_t", F.lit(True))
    flagged = d.join(touched, "deal_id", "left").withColumn("has_email_touch", F.coalesce("_t", F.lit(False)))
    per = flagged.groupBy("has_email_touch").agg(
        F.count(F.lit(1)).alias("closed_deals"), F.count_if(F.col("deal_stage") == "closedwon").alias("won_deals")
    )
    return per.select("has_email_touch", "closed_deals", "won_deals", ratio(F.col("won_deals"), F.col("closed_deals")).alias("win_rate"))


# Lead score bands (lower bound -> stage), highest first.
SCORE_BANDS = ((70, "customer"), (45, "salesqualifiedlead"), (25, "marketingqualifiedlead"))
# Raw lead source -> marketing channel; anything else is OTHER_CAMPAIGNS.
SOURCE_CHANNELS = {
    "google": "PAID_SEARCH",
    "linkedin": "PAID_SOCIAL",
    "organic": "ORGANIC_SEARCH",
    "referral": "REFERRALS",
    "g2": "REFERRALS",
    "capterra": "REFERRALS",
    "direct": "DIRECT_TRAFFIC",
    "newsletter": "EMAIL_MARKETING",
}
OTHER_CHANNEL = "OTHER_CAMPAIGNS"


def score_stage(score: F.Column) -> F.Column:
    out = None
    for bound, stage in SCORE_BANDS:
        out = F.when(score >= bound, stage) if out is None else out.when(score >= bound, stage)
    return F.when(score.isNotNull(), out.otherwise("lead"))


def channel_of(raw_source: F.Column) -> F.Column:
    return lookup(SOURCE_CHANNELS, norm(raw_source), OTHER_CHANNEL)


def classify_contacts(contacts: DataFrame) -> DataFrame:
    """Lead-score band and marketing channel of every contact."""
    return contacts.select(
        "contact_id", "lead_score", score_stage(F.col("lead_score")).alias("score_stage"),
        channel_of(F.col("raw_source")).alias("channel"),
    )


MQL_STAGES = ("marketingqualifiedlead", "salesqualifiedlead", "customer")
SQL_STAGES = ("salesqualifiedlead", "customer")


def lead_source_performance(contacts: DataFrame, deals: DataFrame) -> DataFrame:
    """Per channel: leads, MQL share, sales-qualified leads and won deals per SQL."""
    won = deals.where(F.col("deal_stage") == "closedwon").select("contact_id").distinct().withColumn("_won", F.lit(1))
    c = contacts.join(won, "contact_id", "left").select(
        channel_of(F.col("raw_source")).alias("channel"), "lifecycle_stage", "_won"
    )
    per = c.groupBy("channel").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("lifecycle_stage").isin(*MQL_STAGES)).alias("mqls"),
        F.count_if(F.col("lifecycle_stage").isin(*SQL_STAGES)).alias("sqls"),
        F.count_if(F.col("_won") == 1).alias("won"),
    )
    return per.select(
        "channel", "leads", "mqls", ratio(F.col("mqls"), F.col("leads")).alias("mql_rate"),
        "sqls", "won", ratio(F.col("won"), F.col("sqls")).alias("won_per_sql"),
    )


def pql_follow_up(events: DataFrame, accounts: DataFrame, calls: DataFrame, hours: int = 24) -> DataFrame:
    """Each person's first click on an upgrade prompt, and the first call to their company from then on.

    ``in_time`` tells whether the call came within ``hours``.
    """
    person = norm("distinct_id")
    clicks = events.where((F.col("event") == "Upgrade Prompt Clicked") & (person != "anonymous")).groupBy(person.alias("person")).agg(F.min("ts").alias("signal_at"))
    leads = clicks.withColumn("domain", event_domain("person")).join(speaking_accounts(accounts, ["company_name"]).select("domain", "name_key"), "domain")
    # Seen with time reversed, the first call after a click is the last one before it.
    mirrored = lambda time: F.timestamp_micros(-F.unix_micros(time))
    history = calls.select(
        norm_name("prospect_company").alias("name_key"), mirrored(F.col("call_date")).alias("_at"), (-F.col("call_id")).alias("_order"), "call_id", F.col("call_date").alias("call_at")
    ).where("name_key IS NOT NULL")
    answered = asof_attach(leads.withColumn("_signal", mirrored(F.col("signal_at"))), history, "name_key", "_signal", "_at", "_order", ["call_id", "call_at"])
    in_time = F.coalesce(F.col("call_at") <= F.col("signal_at") + F.make_interval(hours=F.lit(hours)), F.lit(False))
    return answered.select("person", "domain", "signal_at", "call_id", "call_at", in_time.alias("in_time"))
