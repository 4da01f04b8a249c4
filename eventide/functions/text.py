"""Text expressions: tokenising and canonical text for maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.time import col_


def space_tokens(text: str | Column) -> Column:
    """Tokens split on the single space character, empty tokens dropped.

    Tabs and other white space stay inside tokens; case and accents are kept.
    """
    return F.filter(F.split(col_(text), " ", -1), lambda t: t != F.lit(""))


def map_text(m: str | Column) -> Column:
    """Canonical text of a string map: 'k=v' entries sorted and joined by ','.

    Entry order does not matter and a null map gives the same text as an empty one.
    """
    entries = F.transform(
        F.map_entries(F.coalesce(col_(m), F.create_map().cast("map<string,string>"))),
        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))),
    )
    return F.array_join(F.array_sort(entries), ",")
