"""Marketing: server-side ad conversions, match rates, funnels and attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numbers import ratio
from revlens.functions.text import nonempty, norm
from revlens.operators.product import ordered_funnel

AD_FUNNEL = ("ViewContent", "Lead", "CompleteRegistration", "StartTrial", "Subscribe", "Purchase")
REVENUE_EVENTS = ("Subscribe", "Purchase")
UNATTRIBUTED = "unattributed"


def hashed(value: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised value; NULL for NULL or ''."""
    return F.when(value.isNotNull() & (value != ""), F.sha2(norm(value), 256))


def hash_ad_conversions(conversions: DataFrame) -> DataFrame:
    """Conversion events ready for the ads API: hashed identity, default source, value and currency."""
    c = conversions.dropDuplicates(["event_id"])
    value = F.col("custom_data.value")
    has_value = value.isNotNull() & (value != 0)
    return c.select(
        "event_id",
        "event_name",
        F.timestamp_seconds("event_time").alias("event_at"),
        F.coalesce("action_source", F.lit("website")).alias("action_source"),
        hashed(F.col("user_data.email")).alias("em"),
        hashed(F.col("user_data.phone")).alias("ph"),
        hashed(F.col("user_data.first_name")).alias("fn"),
        hashed(F.col("user_data.last_name")).alias("ln"),
        F.when(has_value, value).alias("value"),
        F.when(has_value, F.coalesce(F.col("custom_data.currency"), F.lit("USD"))).alias("currency"),
    )


def match_conversions(conversions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each distinct conversion with ``matched``: its hashed e-mail belongs to a contact."""
    c = conversions.select("event_id", "event_name", hashed(F.col("user_data.email")).alias("em")).dropDuplicates(["event_id"])
    known = contacts.select(hashed(F.col("email")).alias("em")).where(F.col("em").isNotNull()).distinct()
    hits = c.join(known, "em", "left_semi").select("event_id").withColumn("matched", F.lit(True))
    return c.join(hits, "event_id", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))


def match_rates(matched: DataFrame) -> DataFrame:
    """Conversions, matched, unmatched and match rate per event name."""
    per = matched.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.count_if("matched").alias("matched"),
    )
    return per.select(
        "event_name", "conversions", "matched", (F.col("conversions") - F.col("matched")).alias("unmatched"),
        ratio(F.col("matched"), F.col("conversions")).alias("match_rate"),
    )


def ad_funnel(conversions: DataFrame, steps=AD_FUNNEL) -> DataFrame:
    """Ordered ad funnel from content view to purchase, per person (normalised e-mail)."""
    c = conversions.select(
        nonempty(norm(F.col("user_data.email"))).alias("person"),
        "event_name",
        F.timestamp_seconds("event_time").alias("ts"),
    )
    return ordered_funnel(c, "person", "event_name", "ts", steps)


def attribution_credits(conversions: DataFrame, touches: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Per model, conversion and channel: the share of the conversion credited.

    Columns: model, event_id, channel, share, value, time.

    For every conversion and every channel its person was touched on, the
    touches of that channel in [time - lookback, time] are counted, and the
    earliest and latest of them found, with a range window over the person's
    touches of that channel.  Time is cut into buckets of ``lookback_days``:
    a touch sits in its own bucket and, as context, in the next one, so the
    window of a conversion lies within its bucket's partition and no
    (conversion, touch) pairs are formed.  Credit per model sums to the
    conversion value; conversions without a touch are 'unattributed'.
    """
    span = lookback_days * 86_400_000_000
    conv = (
        conversions.where(F.col("event_name").isin(*REVENUE_EVENTS))
        .select(
            "event_id",
            norm(F.col("user_data.email")).alias("person"),
            F.timestamp_seconds("event_time").alias("time"),
            F.col("custom_data.value").alias("value"),
        )
        .dropDuplicates(["event_id"])
        .where(F.col("value").isNotNull() & (F.col("value") != 0))
    )
    tch = touches.select(norm("email").alias("person"), "channel", "touch_id", "touched_at").where(
        F.col("person").isNotNull()
    )
    channels = tch.select("person", "channel").distinct()
    probes = conv.where(F.col("person").isNotNull()).join(channels, "person").select(
        "person", "channel", F.unix_micros("time").alias("_us"), "event_id",
        F.lit(None).cast("long").alias("touch_id"), F.lit(True).alias("_probe"),
    )
    marks = tch.select(
        "person", "channel", F.unix_micros("touched_at").alias("_us"), F.lit(None).cast(conv.schema["event_id"].dataType).alias("event_id"),
        "touch_id", F.lit(False).alias("_probe"),
    )
    marks = marks.withColumn("_b", F.floor(F.col("_us") / F.lit(span)))
    marks = marks.unionByName(marks.withColumn("_b", F.col("_b") + 1))
    probes = probes.withColumn("_b", F.floor(F.col("_us") / F.lit(span)))
    both = probes.unionByName(marks)
    w = Window.partitionBy("person", "channel", "_b").orderBy("_us").rangeBetween(-span, 0)
    touch_key = F.when(~F.col("_probe"), F.struct("_us", "touch_id", "channel"))
    per_channel = both.select(
        "event_id", "channel", "_probe",
        F.count(touch_key).over(w).alias("n"),
        F.min(touch_key).over(w).alias("first"),
        F.max(touch_key).over(w).alias("last"),
    ).where(F.col("_probe") & (F.col("n") > 0))
    # Per conversion (a handful of channel rows): total touches, earliest and latest touch.
    by_conv = Window.partitionBy("event_id")
    ranked = per_channel.select(
        "event_id", "channel", "n", "first", "last",
        F.sum("n").over(by_conv).alias("_total"),
        F.min("first").over(by_conv).alias("_first"),
        F.max("last").over(by_conv).alias("_last"),
    )

    def credit(model: str, channel: F.Column, share: F.Column) -> F.Column:
        return F.struct(F.lit(model).alias("model"), channel.alias("channel"), share.cast("double").alias("share"))

    # Each channel row gives its linear share, and the first / last credit if it holds that touch.
    offered = F.array(
        credit("linear", F.col("channel"), F.col("n") / F.col("_total")),
        F.when(F.col("first") == F.col("_first"), credit("first", F.col("channel"), F.lit(1.0))),
        F.when(F.col("last") == F.col("_last"), credit("last", F.col("channel"), F.lit(1.0))),
    )
    credits = ranked.select("event_id", F.explode(F.filter(offered, lambda c: c.isNotNull())).alias("_c"))
    unattributed = F.array(*[credit(m, F.lit(UNATTRIBUTED), F.lit(1.0)) for m in ("first", "last", "linear")])
    joined = conv.select("event_id", "value", "time").join(credits, "event_id", "left")
    return joined.select(
        "event_id", "value", "time",
        F.explode(F.when(F.col("_c").isNull(), unattributed).otherwise(F.array("_c"))).alias("_c"),
    ).select(F.col("_c.model").alias("model"), "event_id", F.col("_c.channel").alias("channel"), F.col("_c.share").alias("share"), "value", "time")


def attribute_revenue(conversions: DataFrame, touches: DataFrame, lookback_days: int = 30) -> DataFrame:
    """First-touch, last-touch and linear credit of conversion revenue to channels."""
    return attribution_credits(conversions, touches, lookback_days).groupBy("model", "channel").agg(
        F.sum("share").alias("credited_conversions"),
        F.sum(F.col("share") * F.col("value").cast("double")).alias("revenue"),
    )


def channel_return_on_spend(
    conversions: DataFrame, touches: DataFrame, model: str = "linear", lookback_days: int = 30
) -> DataFrame:
    """Per channel and month: touches, spend, attributed conversions and revenue, and revenue per unit spent.

    Spend counts in the month of the touch and revenue in the month of the
    conversion (UTC), credited by ``model``.  Both sides are reduced to one
    row per (channel, month) before they meet.  A channel-month without
    spend has ``return_on_spend`` NULL; revenue without a touch shows under
    'unattributed'.
    """
    credits = attribution_credits(conversions, touches, lookback_days).where(F.col("model") == model)
    revenue = credits.groupBy("channel", F.trunc("time", "month").alias("month")).agg(
        F.sum("share").alias("credited_conversions"),
        F.sum(F.col("share") * F.col("value").cast("double")).alias("attributed_revenue"),
    )
    spend = touches.groupBy("channel", F.trunc("touched_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("touches"), F.sum("cost").alias("spend")
    )
    r = revenue.alias("r")
    both = spend.alias("s").join(
        r, F.col("s.channel").eqNullSafe(F.col("r.channel")) & F.col("s.month").eqNullSafe(F.col("r.month")), "full"
    )
    spent = F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(18,2)")
    return both.select(
        F.coalesce("s.month", "r.month").alias("month"),
        F.coalesce("s.channel", "r.channel").alias("channel"),
        F.coalesce("touches", F.lit(0)).cast("bigint").alias("touches"),
        spent.alias("spend"),
        F.coalesce("credited_conversions", F.lit(0.0)).alias("credited_conversions"),
        F.coalesce("attributed_revenue", F.lit(0.0)).alias("attributed_revenue"),
        F.try_divide(F.coalesce("attributed_revenue", F.lit(0.0)), F.when(spent > 0, spent.cast("double"))).alias(
            "return_on_spend"
        ),
    )
