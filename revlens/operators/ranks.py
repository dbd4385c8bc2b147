"""Exact medians per group, without bringing a group's values together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.store import cut_lineage

#: Bits told apart per pass; a pass counts at most 2 ** DIGIT values per group and middle rank.
DIGIT = 16


def grouped_medians(rows: DataFrame, group: str, value: str, bits: int = 48) -> DataFrame:
    """Median of ``value``, an integer from 0 to below 2 ** ``bits``, per group: (group, median).

    The middle ranks are narrowed down digit by digit: each pass counts the
    values that begin like the middle one found so far by their next digit,
    and the running count tells which digit the middle one has.  Counts are
    made before the shuffle, so no task holds a group's values.  Null values
    are left out; an even count gives the mean of the two middle values.
    """
    rows = cut_lineage(rows.select(F.col(group).alias("_g"), F.col(value).cast("long").alias("_v")).where("_v IS NOT NULL"))
    sizes = rows.groupBy("_g").agg(F.count("*").alias("_n"))
    middles = F.array(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)
    wanted = sizes.select("_g", F.posexplode(middles).alias("_which", "_rank"), F.lit(0).cast("long").alias("_begin"))
    for shift in reversed(range(0, bits, DIGIT)):
        begins = F.shiftright("_v", shift + DIGIT) == F.col("_begin")
        near = rows.join(wanted, "_g").where(begins).groupBy("_g", "_which", "_rank", F.shiftright("_v", shift).alias("_next")).agg(F.count("*").alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy("_g", "_which").orderBy("_next"))
        counted = near.withColumn("_upto", upto).where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank")))
        wanted = cut_lineage(counted.select("_g", "_which", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"), F.col("_next").alias("_begin")))
    return wanted.groupBy(F.col("_g").alias(group)).agg(F.avg("_begin").alias("median"))
