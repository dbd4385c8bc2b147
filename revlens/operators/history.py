"""Slowly changing history of application company snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numbers import ratio
from revlens.operators.timeline import with_neighbour

TRACKED = ("status", "plan_type", "mrr")


def scd2_history(snapshots: DataFrame, key: str = "account_id", tracked=TRACKED) -> DataFrame:
    """Versions with valid_from / valid_to / is_current; updated_at-only changes are not versions.

    NULL equals NULL when comparing tracked values.  A snapshot opens a
    version when it is the entity's first or differs from the previous one;
    a version ends where the entity's next version starts.  Neighbours come
    from ``with_neighbour``, so an entity with a very long history is
    spread over its months.
    """
    rows = snapshots.select(key, "captured_at", "snapshot_id", *tracked)
    with_prev = with_neighbour(rows, key, "captured_at", "snapshot_id", list(tracked))
    changed = F.col("_nb").isNull()
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_nb.{c}"))
    starts = with_prev.where(changed).drop("_nb")
    versions = with_neighbour(starts, key, "captured_at", "snapshot_id", ["captured_at"], direction="next")
    return versions.select(
        key,
        F.col("captured_at").alias("valid_from"),
        F.col("_nb.captured_at").alias("valid_to"),
        F.col("_nb").isNull().alias("is_current"),
        *tracked,
    )


# Allowed status moves (staying the same is always allowed); any other from-value may move to Active.
STATUS_MOVES = {"Trial": ("Active", "Churned"), "Active": ("At Risk",), "At Risk": ("Churned", "Active"), "Churned": ()}
DEFAULT_STATUS_TARGET = "Active"
# Allowed plan moves: one step up at a time.
PLAN_MOVES = {"Free": ("Starter",), "Starter": ("Pro",), "Pro": ("Enterprise",)}


def _allowed(frm: F.Column, to: F.Column, moves: dict, default_target: str | None) -> F.Column:
    cond = frm.eqNullSafe(to)
    for src, targets in moves.items():
        if targets:
            cond = cond | ((frm == src) & to.isin(*targets))
    if default_target is not None:
        known = F.coalesce(frm.isin(*moves.keys()), F.lit(False))
        cond = cond | (~known & (to == default_target))
    return F.coalesce(cond, F.lit(False))


def transition_matrix(snapshots: DataFrame, key: str = "account_id") -> DataFrame:
    """Counts and shares of consecutive status and plan moves, flagged against the allowed sets."""

    def moves(attr: str, column: str, filt) -> DataFrame:
        rows = snapshots if filt is None else snapshots.where(filt)
        pairs = with_neighbour(rows.select(key, "captured_at", "snapshot_id", column), key, "captured_at", "snapshot_id", [column])
        return pairs.where(F.col("_nb").isNotNull()).select(
            F.lit(attr).alias("attribute"), F.col(f"_nb.{column}").alias("from_value"), F.col(column).alias("to_value")
        )

    allm = moves("status", "status", F.col("status").isNotNull()).unionByName(moves("plan", "plan_type", None))
    counts = allm.groupBy("attribute", "from_value", "to_value").agg(F.count(F.lit(1)).alias("moves"))
    total = F.sum("moves").over(Window.partitionBy("attribute", "from_value"))
    allowed = F.when(
        F.col("attribute") == "status", _allowed(F.col("from_value"), F.col("to_value"), STATUS_MOVES, DEFAULT_STATUS_TARGET)
    ).otherwise(_allowed(F.col("from_value"), F.col("to_value"), PLAN_MOVES, None))
    return counts.select("attribute", "from_value", "to_value", "moves", ratio(F.col("moves"), total).alias("share"), allowed.alias("allowed"))
