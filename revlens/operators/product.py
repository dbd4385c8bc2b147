"""Product analytics: typed events, funnels, sessions, adoption and profiles.

A person is the normalised ``distinct_id``.  ``anonymous`` holds about a
tenth of all events, so it is filtered out before any per-person work, where
it would be one enormous key.  Duplicated event ids are removed only where a
result counts events; minima and distinct counts are unaffected by copies,
which saves a shuffle of the whole event table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import jsonx
from revlens.functions.events import FEATURE_USED, with_fields
from revlens.functions.numbers import ratio
from revlens.functions.text import norm
from revlens.operators.ranks import grouped_medians
from revlens.operators.timeline import gap_sessions
from revlens.sources.store import cut_lineage

ANONYMOUS = "anonymous"
ERROR_ACTIONS = ("export_failed_error", "remediation_failed_error")
ACTIVATION_ACTIONS = ("connect_aws", "connect_gcp")
PRODUCT_FUNNEL = ("User Signed Up", "Onboarding Completed", "Upgrade Prompt Clicked", "Subscription Started")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (copies of an id are identical)."""
    return events.dropDuplicates(["event_id"])


def with_person(events: DataFrame) -> DataFrame:
    """Events of identified people, with ``person`` = normalised distinct_id."""
    return events.withColumn("person", norm("distinct_id")).where(F.col("person") != ANONYMOUS)


def flatten_events(events: DataFrame) -> DataFrame:
    """Typed columns from the JSON properties; wrong types give NULL.

    ``$identify`` events read plan and company from their ``$set`` object
    when it is present.  A missing feature_name is category_action.
    """
    # The parsed object and the object holding plan and company are columns
    # of their own, so each row's JSON is parsed once, not once per field.
    parsed = distinct_events(events).withColumn("_o", jsonx.parse_object("properties"))
    obj = F.col("_o")
    set_obj = jsonx.as_object(jsonx.field(obj, "$set"))
    parsed = parsed.withColumn(
        "_s", F.when((F.col("event") == "$identify") & set_obj.isNotNull(), set_obj).otherwise(obj)
    )
    person_src = F.col("_s")
    cat = jsonx.string_field(obj, "feature_category")
    act = jsonx.string_field(obj, "feature_action")
    name = F.coalesce(
        jsonx.string_field(obj, "feature_name"),
        F.when(cat.isNotNull() & act.isNotNull(), F.concat(cat, F.lit("_"), act)),
    )
    return parsed.select(
        "event_id",
        "distinct_id",
        "event",
        "ts",
        cat.alias("feature_category"),
        act.alias("feature_action"),
        name.alias("feature_name"),
        jsonx.int_field(obj, "load_time_ms").alias("load_time_ms"),
        jsonx.string_field(person_src, "plan").alias("plan"),
        jsonx.string_field(person_src, "company").alias("company"),
        jsonx.int_field(obj, "score").try_cast("int").alias("score"),
    )


# ------------------------------------------------------------------ funnels
def ordered_funnel(steps_df: DataFrame, person: str, name: str, time: str, steps: tuple) -> DataFrame:
    """People reaching each step at or after reaching the previous one.

    Step k is reached at the person's first step-k event at or after the time
    step k-1 was reached.  Each step is one join of that step's events with
    the people who reached the previous step, then a minimum per person, so no
    person's events are ever collected together.  The funnel events (three
    columns of the few event types that are steps) are checkpointed once, so
    the event table is scanned once however many steps there are.
    """
    spark = steps_df.sparkSession
    relevant = cut_lineage(
        steps_df.where(F.col(name).isin(*steps))
        .select(F.col(person).alias("_p"), F.col(name).alias("_e"), F.col(time).alias("_t"))
        .where(F.col("_p").isNotNull())
    )
    reached = relevant.where(F.col("_e") == steps[0]).groupBy("_p").agg(F.min("_t").alias("_at"))
    counts = [reached.agg(F.count(F.lit(1)).alias("people")).select(F.lit(1).alias("step"), "people")]
    for k, step in enumerate(steps[1:], start=2):
        cand = relevant.where(F.col("_e") == step).join(reached, "_p").where(F.col("_t") >= F.col("_at"))
        reached = cand.groupBy("_p").agg(F.min("_t").alias("_at"))
        counts.append(reached.agg(F.count(F.lit(1)).alias("people")).select(F.lit(k).alias("step"), "people"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    names = spark.createDataFrame([(i + 1, s) for i, s in enumerate(steps)], "step int, event string")
    w = Window.partitionBy(F.lit(1)).orderBy("step")
    first = F.first("people").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.coalesce(F.lag("people").over(w), F.col("people"))
    return (
        names.join(F.broadcast(out), "step")
        .select(
            F.col("step").cast("int").alias("step"),
            "event",
            F.col("people").cast("bigint").alias("people"),
            ratio(F.col("people"), prev).alias("rate_from_previous"),
            ratio(F.col("people"), first).alias("rate_from_first"),
        )
    )


def product_funnel(events: DataFrame, steps=PRODUCT_FUNNEL) -> DataFrame:
    return ordered_funnel(with_person(events), "person", "event", "ts", steps)


# ------------------------------------------------------------------ sessions
def sessionize(events: DataFrame, gap_minutes: int = 30, opener: str | None = "Session Started") -> DataFrame:
    """Sessions per person, split on a gap over ``gap_minutes`` or an ``opener`` event."""
    e = with_person(distinct_events(events))
    opens = (F.col("event") == opener) if opener else None
    s = gap_sessions(e, "person", "ts", "event_id", gap_minutes * 60, opens)
    return s.select(
        F.col("person").alias("distinct_id"),
        "session_start",
        "session_end",
        F.col("events").cast("bigint").alias("events"),
        F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000)).cast("bigint").alias("duration_seconds"),
    )


# ------------------------------------------------------------------ adoption and health
def feature_of(obj: Column) -> Column:
    cat = jsonx.string_field(obj, "feature_category")
    act = jsonx.string_field(obj, "feature_action")
    return F.coalesce(
        jsonx.string_field(obj, "feature_name"),
        F.when(cat.isNotNull() & act.isNotNull(), F.concat(cat, F.lit("_"), act)),
    )


def feature_adoption(events: DataFrame) -> DataFrame:
    """Daily active people overall (feature NULL) and per feature, with each feature's share."""
    # The properties are parsed once into their own column: the feature
    # reads three fields, and an inline parse would run once per reference.
    e = (
        with_person(events)
        .select(
            F.to_date("ts").alias("activity_date"),
            "person",
            F.when(F.col("event") == "Feature Used", jsonx.parse_object("properties")).alias("_p"),
        )
        .select("activity_date", "person", feature_of(F.col("_p")).alias("feature"))
    )
    agg = (
        e.groupingSets([["activity_date"], ["activity_date", "feature"]], "activity_date", "feature")
        .agg(F.count_distinct("person").alias("users"), F.grouping_id().alias("_g"))
        .where((F.col("_g") == 1) | F.col("feature").isNotNull())
    )
    daily = F.max(F.when(F.col("_g") == 1, F.col("users"))).over(Window.partitionBy("activity_date"))
    return agg.select(
        "activity_date",
        F.when(F.col("_g") == 1, F.lit(None).cast("string")).otherwise(F.col("feature")).alias("feature"),
        F.col("users").cast("bigint").alias("users"),
        ratio(F.col("users"), daily).alias("share"),
    )


def feature_uses(events: DataFrame) -> DataFrame:
    """Distinct 'Feature Used' events with category, action and load time."""
    used = with_fields(distinct_events(events.where(F.col("event") == FEATURE_USED)))
    return used.select("feature_category", "feature_action", "load_time_ms").where(F.col("feature_category").isNotNull())


def feature_health(events: DataFrame) -> DataFrame:
    """Uses, error rate and exact median / p95 load time per feature category."""
    u = feature_uses(events)
    return u.groupBy("feature_category").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_if(F.col("feature_action").isin(*ERROR_ACTIONS)).alias("errors"),
        F.percentile(F.col("load_time_ms").cast("double"), 0.5).alias("median_load_ms"),
        F.percentile(F.col("load_time_ms").cast("double"), 0.95).alias("p95_load_ms"),
    ).select(
        "feature_category", "uses", "errors", ratio(F.col("errors"), F.col("uses")).alias("error_rate"),
        "median_load_ms", "p95_load_ms",
    )


def approx_feature_latency_quantiles(events: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate p50 / p95 / p99 load time per category within ``rank_error`` in rank."""
    accuracy = int(10 / rank_error)
    u = feature_uses(events).where(F.col("load_time_ms").isNotNull())
    q = F.percentile_approx("load_time_ms", [0.5, 0.95, 0.99], accuracy)
    return u.groupBy("feature_category").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q")).select(
        "feature_category",
        "samples",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p95_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


# log2 of the register count of the distinct-count sketches: 16,384 registers,
# a relative standard error of about 0.8% once a group outgrows exact counting.
SKETCH_LG_K = 14


def sketch_distinct(c: Column | str, lg_k: int = SKETCH_LG_K) -> Column:
    """Mergeable distinct-count estimate (a DataSketches HLL sketch per group).

    Small groups are counted from the sketch's list of hashed values, so a
    day with 17 people reads 17, not 16 as a register-only HyperLogLog can;
    large groups fall back to the registers.  Partial sketches are built
    map-side and merged after the shuffle, whatever the partitioning.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_daily_active_users(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated daily active people from a distinct-count sketch per day."""
    return (
        with_person(events)
        .groupBy(F.to_date("ts").alias("activity_date"))
        .agg(sketch_distinct("person", lg_k).alias("users_estimate"))
    )


def approx_people_per_account(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct people per e-mail domain from a distinct-count sketch."""
    e = events.select(norm("distinct_id").alias("person")).where(F.col("person").contains("@"))
    return e.groupBy(F.substring_index("person", "@", -1).alias("domain")).agg(
        sketch_distinct("person", lg_k).alias("people_estimate")
    )


# ------------------------------------------------------------------ cohorts
def _signups(people_events: DataFrame) -> DataFrame:
    return (
        people_events.where(F.col("event") == "User Signed Up")
        .groupBy("person")
        .agg(F.min("ts").alias("signup"))
        .withColumn("cohort_week", F.to_date(F.date_trunc("week", "signup")))
    )


def _after_signup(people_events: DataFrame, signups: DataFrame, names: list[str]) -> DataFrame:
    return people_events.where(F.col("event").isin(*names)).join(signups, "person").where(F.col("ts") >= F.col("signup"))


def activation_metrics(events: DataFrame) -> DataFrame:
    """Per weekly signup cohort: onboarding, 7-day activation and median minutes to first report."""
    e = with_person(events)
    s = _signups(e)
    later = _after_signup(e, s, ["Onboarding Completed", "Feature Used", "Report Generated"]).withColumn(
        "_p", F.when(F.col("event") == "Feature Used", jsonx.parse_object("properties"))
    )
    action = jsonx.string_field(F.col("_p"), "feature_action")
    week_after = F.col("signup") + F.expr("INTERVAL 7 DAYS")
    per_person = later.groupBy("person").agg(
        F.max((F.col("event") == "Onboarding Completed").cast("int")).alias("_onb"),
        F.max((action.isin(*ACTIVATION_ACTIONS) & (F.col("ts") <= week_after)).cast("int")).alias("_act"),
        F.min(F.when(F.col("event") == "Report Generated", F.col("ts"))).alias("_report"),
    )
    # One small row per person; both aggregates below read it.
    joined = cut_lineage(s.join(per_person, "person", "left").withColumn("_waited", F.unix_micros("_report") - F.unix_micros("signup")))
    medians = grouped_medians(joined, "cohort_week", "_waited")
    cohort = joined.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(F.col("_onb") == 1).alias("onboarded"),
        F.count_if(F.col("_act") == 1).alias("activated"),
    )
    cohort = cohort.join(medians, "cohort_week", "left").withColumn("median_minutes_to_report", F.col("median") / 60_000_000)
    return cohort.select(
        "cohort_week", "signups", "onboarded", ratio(F.col("onboarded"), F.col("signups")).alias("onboarding_rate"),
        "activated", ratio(F.col("activated"), F.col("signups")).alias("activation_rate"), "median_minutes_to_report",
    )


def trial_conversion(events: DataFrame) -> DataFrame:
    """Per weekly signup cohort: share converting to paid and share clicking an upgrade prompt."""
    e = with_person(events)
    s = _signups(e)
    later = _after_signup(e, s, ["Subscription Started", "Upgrade Prompt Clicked"])
    per_person = later.groupBy("person").agg(
        F.max((F.col("event") == "Subscription Started").cast("int")).alias("_conv"),
        F.max((F.col("event") == "Upgrade Prompt Clicked").cast("int")).alias("_pql"),
    )
    cohort = s.join(per_person, "person", "left").groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(F.col("_conv") == 1).alias("converted"),
        F.count_if(F.col("_pql") == 1).alias("pqls"),
    )
    return cohort.select(
        "cohort_week", "signups", "converted", ratio(F.col("converted"), F.col("signups")).alias("conversion_rate"),
        "pqls", ratio(F.col("pqls"), F.col("signups")).alias("pql_rate"),
    )


def stage_velocity(events: DataFrame) -> DataFrame:
    """Days from a person's first MQL signal to the next sales-qualified signal.

    The three stage events are checkpointed once (person, event, time) and
    both passes read them, so the event table is scanned once.
    """
    e = cut_lineage(
        with_person(events)
        .where(F.col("event").isin("User Signed Up", "Onboarding Completed", "Upgrade Prompt Clicked"))
        .select("person", "event", "ts")
    )
    firsts = e.groupBy("person").agg(
        F.min(F.when(F.col("event") == "User Signed Up", F.col("ts"))).alias("first_lead_at"),
        F.min(F.when(F.col("event") == "Onboarding Completed", F.col("ts"))).alias("first_mql_at"),
    ).where(F.col("first_mql_at").isNotNull())
    sql = (
        e.where(F.col("event") == "Upgrade Prompt Clicked")
        .join(firsts.select("person", "first_mql_at"), "person")
        .where(F.col("ts") >= F.col("first_mql_at"))
        .groupBy("person")
        .agg(F.min("ts").alias("sql_at"))
    )
    out = firsts.join(sql, "person", "left")
    days = (F.unix_micros("sql_at") - F.unix_micros("first_mql_at")) / F.lit(86_400_000_000.0)
    return out.select(F.col("person").alias("distinct_id"), "first_lead_at", "first_mql_at", "sql_at", days.alias("days_mql_to_sql"))


# ------------------------------------------------------------------ profiles
def latest_profiles(events: DataFrame) -> DataFrame:
    """Each person's latest value of every profile property from identify events.

    The property map is exploded to (person, key) rows and reduced with
    ``max_by`` (partial aggregation), so a person with many identify calls is
    combined map-side; only the final, small key set is gathered per person.
    """
    ident = events.where(F.col("event") == "$identify").select(
        "event_id", "ts", norm("distinct_id").alias("distinct_id"), jsonx.parse_object("properties").alias("_o")
    )
    set_obj = jsonx.as_object(jsonx.field(F.col("_o"), "$set"))
    flat = F.map_filter(
        F.variant_get(F.col("_o"), "$", "map<string,variant>"), lambda k, v: ~k.startswith("$")
    )
    props = F.when(set_obj.isNotNull(), F.variant_get(set_obj, "$", "map<string,variant>")).otherwise(flat)
    kv = ident.select("event_id", "ts", "distinct_id", F.explode(props).alias("key", "_v"))
    kind = F.schema_of_variant("_v")
    value = F.when(kind == "STRING", F.variant_get("_v", "$", "string")).when(kind != "VOID", F.to_json("_v"))
    kv = kv.withColumn("value", value).where(F.col("value").isNotNull())
    latest = kv.groupBy("distinct_id", "key").agg(F.max_by("value", F.struct("ts", "event_id")).alias("value"))
    return latest.groupBy("distinct_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("key", "value")))).alias("profile")
    )
