"""Account domain and feature fields of product events.

They are read from the person id and the JSON properties, which takes much
longer than reading a column, so jobs that need them often store them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import jsonx
from revlens.functions.text import event_domain

FEATURE_USED = "Feature Used"
FIELDS = ("domain", "feature_category", "feature_action", "load_time_ms")


def with_fields(events: DataFrame) -> DataFrame:
    """Events with the columns ``FIELDS``; events that have them all stay as they are.

    The feature fields are NULL except for 'Feature Used' events.
    """
    if set(FIELDS) <= set(events.columns):
        return events
    # Parsed once into a column of its own rather than once per field read.
    parsed = events.withColumn("_p", F.when(F.col("event") == FEATURE_USED, jsonx.parse_object("properties")))
    p = F.col("_p")
    return parsed.select(
        *events.columns,
        event_domain("distinct_id").alias("domain"),
        jsonx.string_field(p, "feature_category").alias("feature_category"),
        jsonx.string_field(p, "feature_action").alias("feature_action"),
        jsonx.int_field(p, "load_time_ms").alias("load_time_ms"),
    )
