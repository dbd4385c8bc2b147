"""String normalisation used to join layers that share no key.

Spark's ``trim`` only removes ASCII spaces, while feeds arrive padded with
tabs, newlines and Unicode spaces.  ``WS`` is the Unicode white-space class
plus the ASCII file/group/record/unit separators, which Python's ``str.strip``
also removes, so hashes and joins agree with values cleaned elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's (?U)\s) plus the separators \x1c-\x1f.
WS = r"[\s\x1c-\x1f]"
# The same characters one by one: trimming them is much faster than a pattern tried at every place of a text.
_WS_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_INNER_WS = rf"(?U){WS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.btrim(_col(c), F.lit(_WS_CHARS))


def norm(c: Column | str) -> Column:
    """Lower-case and strip: the form in which e-mails and domains are compared."""
    return F.lower(strip(c))


def norm_name(c: Column | str) -> Column:
    """``norm`` with inner white-space runs collapsed to one space (company names)."""
    return F.regexp_replace(norm(c), _INNER_WS, " ")


def nonempty(c: Column) -> Column:
    """NULL for an empty string, else the value."""
    return F.when(c != F.lit(""), c)


def after_last_at(c: Column) -> Column:
    """Text after the last '@', NULL when there is none."""
    return F.when(c.contains("@"), F.substring_index(c, "@", -1))


def email_domain(c: Column | str) -> Column:
    """Domain of a raw e-mail: text after the last '@' of its normalised form."""
    return after_last_at(norm(c))


def event_domain(distinct_id: Column | str) -> Column:
    """Account domain of a product-analytics person id.

    Live events carry an e-mail, batch events ``user_`` plus the domain with
    dots written as underscores; ``anonymous`` (and anything else) has none.
    """
    d = norm(distinct_id)
    return (
        F.when(d.contains("@"), F.substring_index(d, "@", -1))
        .when(d.startswith("user_"), F.regexp_replace(F.substr(d, F.lit(6)), "_", "."))
    )


def first_token(c: Column) -> Column:
    """First white-space separated token of an already stripped string ('' if none)."""
    return F.coalesce(F.regexp_extract(c, r"(?U)^([^\s\x1c-\x1f]+)", 1), F.lit(""))


def last_token_if_several(c: Column) -> Column:
    """Last token when the stripped string has two or more tokens, else ''."""
    return F.when(c.rlike(rf"(?U){WS}"), F.regexp_extract(c, r"(?U)([^\s\x1c-\x1f]+)$", 1)).otherwise(F.lit(""))
