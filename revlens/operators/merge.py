"""Merges expressed as joins: upserts of a batch into a table.

There is no MERGE INTO on plain Parquet, so each merge is a join whose result
is published as a new table version by ``revlens.sources.store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import norm
from revlens.operators.accounts import latest_per_key


def upsert_by_key(
    target: DataFrame | None,
    updates: DataFrame,
    key: str,
    order: list[str],
    keep: list[str],
) -> DataFrame:
    """Insert or overwrite rows of ``target`` by ``key``.

    Within ``updates`` the row with the greatest ``order`` tuple per key wins.
    A key already in ``target`` keeps the target's ``keep`` columns (surrogate
    id, first creation time) and takes every other column from the winning
    update, NULLs included; a new key is inserted as it is.  Upserting the same
    batch again yields the same table.
    """
    winners = latest_per_key(updates, [key], order)
    if target is None:
        return winners
    cols = winners.columns
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols])
    joined = t.join(winners, t[f"_t_{key}"] == winners[key], "full_outer")
    in_batch = winners[key].isNotNull()
    out = []
    for c in cols:
        if c == key:
            out.append(F.coalesce(winners[key], t[f"_t_{key}"]).alias(c))
        elif c in keep:
            out.append(F.when(t[f"_t_{key}"].isNotNull(), t[f"_t_{c}"]).otherwise(winners[c]).alias(c))
        else:
            out.append(F.when(in_batch, winners[c]).otherwise(t[f"_t_{c}"]).alias(c))
    return joined.select(*out)


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts to merge away, and the account of the same normalised domain that stays: (account_id, survivor).

    The first created stays, the lowest id among equals.  Accounts without a
    domain are never merged.
    """
    keyed = accounts.select("account_id", "created_at", norm("domain").alias("domain")).where("domain <> ''")
    first = keyed.groupBy("domain").agg(F.min_by("account_id", F.struct("created_at", "account_id")).alias("survivor"))
    return keyed.join(first, "domain").where("account_id <> survivor").select("account_id", "survivor")
