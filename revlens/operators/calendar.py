"""The calendar table that time-based reports join against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUARTER_END_MONTHS = (3, 6, 9, 12)


def date_dimension(spark: SparkSession, as_of: str, years_back: int = 2, years_forward: int = 1) -> DataFrame:
    """One row per day from ``as_of`` - 365 * ``years_back`` days through
    ``as_of`` + 365 * ``years_forward`` days, both ends included (1,096 rows
    by default).

    Columns: date_day, year, month, day, quarter, week_of_year (ISO),
    day_of_week (0 = Monday), day_name and month_name (full English names),
    is_weekend, is_month_end, is_quarter_end.  Built from one row exploded
    into the day sequence.
    """
    anchor = F.to_date(F.lit(as_of))
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.date_sub(anchor, 365 * years_back), F.date_add(anchor, 365 * years_forward), F.expr("INTERVAL 1 DAY"))
        ).alias("date_day")
    )
    d = F.col("date_day")
    month_end = d == F.last_day(d)
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        F.weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        month_end.alias("is_month_end"),
        (month_end & F.month(d).isin(*QUARTER_END_MONTHS)).alias("is_quarter_end"),
    )
