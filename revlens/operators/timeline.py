"""Order-dependent building blocks that stay safe on hot keys.

A window partitioned only by an entity key sends the whole history of a hot
entity (one account may hold a third of all rows) to a single task.  These
helpers split each entity's timeline into time buckets, do the ordered work
inside a bucket, and stitch buckets together with a per-bucket summary whose
size is the number of buckets, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def islands(df: DataFrame, key: list[str], order: Column | str, flag: str, min_length: int = 1) -> DataFrame:
    """Runs of consecutive rows (per ``key``, by ``order``) where ``flag`` is true.

    Adds ``_island`` (an id of the run within the key) to the flagged rows;
    gaps-and-islands by the difference of two row numbers.  Rows of one key
    are ordered together, so use it for bounded keys (a subscription's
    invoices, an account's days).
    """
    w_all = Window.partitionBy(*key).orderBy(order)
    w_flag = Window.partitionBy(*key, flag).orderBy(order)
    marked = df.withColumn("_island", F.row_number().over(w_all) - F.row_number().over(w_flag))
    return marked.where(F.col(flag))


def day_islands(days: DataFrame, key: list[str], day: str) -> DataFrame:
    """Maximal runs of consecutive dates per key: key, first_day, last_day, days.

    Each (key, day) row must be distinct.  ``day - row_number`` is constant
    along a run of consecutive days.
    """
    w = Window.partitionBy(*key).orderBy(day)
    anchor = F.date_sub(F.col(day), F.row_number().over(w).cast("int"))
    return (
        days.withColumn("_anchor", anchor)
        .groupBy(*key, "_anchor")
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("days"))
        .drop("_anchor")
    )


def with_neighbour(
    df: DataFrame, key: str, ts: str, tiebreak: str, cols: list[str], direction: str = "previous"
) -> DataFrame:
    """Add the previous (or next) row's ``cols`` per ``key`` in (``ts``,
    ``tiebreak``) order, as ``_nb`` (a struct, NULL at the key's first or
    last row).

    Rows are ordered per (key, month): inside a month ``lag``/``lead`` finds
    the neighbour; a month's first (or last) row takes the last (or first)
    row of the key's nearest earlier (or later) month from a summary with
    one row per key and month.  A hot key is spread over its months.
    """
    prev = direction == "previous"
    d = df.withColumn("_bucket", F.date_trunc("month", ts))
    payload = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col(ts), F.col(tiebreak))
    edge = (F.max_by if prev else F.min_by)(payload, order).alias("_edge")
    summary = d.groupBy(key, "_bucket").agg(edge)
    w_k = Window.partitionBy(key).orderBy("_bucket")
    carried = summary.select(key, "_bucket", (F.lag if prev else F.lead)("_edge").over(w_k).alias("_carry"))
    w_in = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    step = F.lag if prev else F.lead
    inside = step(payload, 1).over(w_in)
    return (
        d.join(carried, [key, "_bucket"])
        .withColumn("_nb", F.coalesce(inside, F.col("_carry")))
        .drop("_bucket", "_carry")
    )


def asof_attach(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    fact_time: str,
    hist_time: str,
    hist_tiebreak: str,
    carry: list[str],
) -> DataFrame:
    """Attach to each fact the ``carry`` columns of the latest history row at or before it.

    History rows at the same time as a fact are valid for it; among history
    rows at one time the highest ``hist_tiebreak`` wins.  Both sides are
    bucketed by month: inside a bucket a running ``last`` picks the version,
    and the version carried into a bucket comes from a window over the
    per-bucket last versions (one row per key and month).  No pairs of
    facts and history rows are ever formed.
    """
    payload = F.struct(*[F.col(c) for c in carry])
    h = history.select(
        F.col(key).alias("_k"),
        F.col(hist_time).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(hist_tiebreak).cast("long").alias("_tb"),
        payload.alias("_v"),
    )
    fact_cols = facts.columns
    f = facts.select(
        F.col(key).alias("_k"),
        F.col(fact_time).cast("timestamp").alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("long").alias("_tb"),
        F.lit(None).cast(payload_type(history, carry)).alias("_v"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("_f"),
    )
    both = h.withColumn("_f", F.lit(None).cast(f.schema["_f"].dataType)).unionByName(f)
    both = both.withColumn("_bucket", F.date_trunc("month", "_t"))
    order = ["_t", "_side", "_tb"]
    # One row per key and bucket holding history or facts: the bucket's last
    # version (NULL where it has facts only), then the version carried in
    # from earlier buckets.
    is_hist = F.col("_side") == 0
    per_bucket = both.groupBy("_k", "_bucket").agg(
        F.max_by(F.when(is_hist, F.col("_v")), F.when(is_hist, F.struct("_t", "_tb"))).alias("_last")
    )
    w_all = Window.partitionBy("_k").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_k", "_bucket", F.last("_last", ignorenulls=True).over(w_all).alias("_in"))
    w_in = Window.partitionBy("_k", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_cur", F.last("_v", ignorenulls=True).over(w_in)).where(F.col("_side") == 1)
    out = inside.join(carried, ["_k", "_bucket"], "left").withColumn("_v", F.coalesce("_cur", "_in"))
    return out.select("_f.*", *[F.col(f"_v.{c}").alias(c) for c in carry])


def count_before(facts: DataFrame, marks: DataFrame, key: str, fact_time: str, mark_time: str, name: str) -> DataFrame:
    """Add to each mark the number of its key's facts before its time, as ``name``.

    Facts are counted up inside (key, month) and months carry their counts
    on, so a key's facts spread over many tasks and never meet its marks in
    pairs.  Marks without a key count 0.
    """
    both = facts.select(F.col(key).alias("_k"), F.col(fact_time).alias("_t"), F.lit(1).alias("_fact")).unionByName(
        marks.select(F.col(key).alias("_k"), F.col(mark_time).alias("_t"), F.lit(0).alias("_fact"), F.struct(*marks.columns).alias("_m")), allowMissingColumns=True
    ).withColumn("_bucket", F.date_trunc("month", "_t"))
    earlier = Window.partitionBy("_k").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_k", "_bucket").agg(F.sum("_fact").alias("_n"))
    carried = carried.select("_k", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_in"))
    # At equal times a mark comes before the facts.
    inside = Window.partitionBy("_k", "_bucket").orderBy("_t", "_fact").rowsBetween(Window.unboundedPreceding, 0)
    counted = both.withColumn("_n", F.sum("_fact").over(inside)).where("_fact = 0").join(carried, ["_k", "_bucket"], "left")
    return counted.select("_m.*", F.when(F.col("_k").isNull(), 0).otherwise(F.col("_n") + F.col("_in")).alias(name))


def payload_type(history: DataFrame, carry: list[str]) -> str:
    fields = ", ".join(f"`{c}`: {history.schema[c].dataType.simpleString()}" for c in carry)
    return f"struct<{fields}>"


def gap_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    gap_seconds: int,
    opens: Column | None = None,
) -> DataFrame:
    """Sessions per ``key``: a new one starts at the key's first event, when
    ``opens`` is true, or after a gap of more than ``gap_seconds``.

    Returns one row per session: key, session_start, session_end, events.

    The ordered work is done per (key, day).  The previous event of a day's
    first event comes from a per-(key, day) summary (latest ts), and session
    numbers continue across days through the running count of session starts
    of earlier days, so a person with a huge history is spread over many
    tasks.
    """
    opens = F.lit(False) if opens is None else opens
    e = events.select(
        F.col(key).alias("_k"), F.col(ts).alias("_ts"), F.col(tiebreak).alias("_tb"), opens.alias("_open")
    ).withColumn("_day", F.to_date("_ts"))
    w_day = Window.partitionBy("_k", "_day").orderBy("_ts", "_tb")
    days = e.groupBy("_k", "_day").agg(F.max("_ts").alias("_day_last"))
    w_k = Window.partitionBy("_k").orderBy("_day")
    days = days.withColumn("_carry_prev", F.lag("_day_last").over(w_k))
    e = e.join(days.select("_k", "_day", "_carry_prev"), ["_k", "_day"])
    prev = F.coalesce(F.lag("_ts").over(w_day), F.col("_carry_prev"))
    gap = F.unix_micros("_ts") - F.unix_micros(prev)
    start = prev.isNull() | F.col("_open") | (gap > F.lit(gap_seconds * 1_000_000))
    e = e.withColumn("_start", start.cast("int"))
    e = e.withColumn("_in_day", F.sum("_start").over(w_day.rowsBetween(Window.unboundedPreceding, 0)))
    starts = e.groupBy("_k", "_day").agg(F.sum("_start").alias("_day_starts"))
    offsets = starts.select(
        "_k",
        "_day",
        F.coalesce(F.sum("_day_starts").over(w_k.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    numbered = e.join(offsets, ["_k", "_day"]).withColumn("_session", F.col("_off") + F.col("_in_day"))
    return numbered.groupBy("_k", "_session").agg(
        F.min("_ts").alias("session_start"),
        F.max("_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).select(F.col("_k").alias(key), "session_start", "session_end", "events")
