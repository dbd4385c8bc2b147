"""Type-checked access to JSON text columns.

Properties and request bodies are free-form JSON.  Contracts of the feeds
distinguish a JSON string from a number ("120" is not 120), so values are
read through Spark's VARIANT type, whose per-value schema tells them apart.
Bad or truncated JSON parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(c: Column | str) -> Column:
    """VARIANT of a JSON text column; NULL for NULL or malformed text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_parse_json(col)


# JSON white space, allowed around a value.
_JSON_WS = " \t\n\r"


def parse_object(c: Column | str) -> Column:
    """VARIANT of a JSON text column when the text is a JSON object, else NULL.

    A text that parses, starts with ``{`` and ends with ``}`` (JSON white
    space aside) is an object; looking at the text is much cheaper than
    asking the VARIANT for its schema, which spells out every nested field.
    The end check also refuses text after the object, which the parser
    alone would ignore.
    """
    col = F.col(c) if isinstance(c, str) else c
    bare = F.btrim(col, F.lit(_JSON_WS))
    return F.when(bare.startswith("{") & bare.endswith("}"), F.try_parse_json(col))


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, key: str) -> Column:
    """VARIANT value of a top-level key (NULL if absent)."""
    return F.variant_get(v, _path(key), "variant")


def kind(v: Column) -> Column:
    """Schema name of a VARIANT value: OBJECT<..>, STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def as_object(v: Column) -> Column:
    """The VARIANT when it holds a JSON object, else NULL."""
    return F.when(is_object(v), v)


def string_field(v: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON string, else NULL."""
    f = field(v, key)
    return F.when(kind(f) == "STRING", F.variant_get(f, "$", "string"))


def int_field(v: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON integer that fits a bigint, else NULL."""
    f = field(v, key)
    return F.when(kind(f) == "BIGINT", F.variant_get(f, "$", "bigint"))


def present_string(v: Column, key: str) -> Column:
    """Value of ``key`` as text when present and not JSON null.

    Request bodies are read this way: a number is taken as its JSON text.
    """
    f = field(v, key)
    k = kind(f)
    return (
        F.when(k == "STRING", F.variant_get(f, "$", "string"))
        .when(k.isNotNull() & (k != "VOID"), F.to_json(f))
    )
