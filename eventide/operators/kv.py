"""Key-value store semantics as set operations over an ordered log of writes.

Each write is ``(seq, key, value_type, op, value)``. The store's final state is computed by
aggregates, never by replaying writes one at a time: a string is the value of the
largest-seq write, a hash keeps each field's latest value, a list is every pushed element in
reverse push order, a set is the distinct members. Deletes ('-D') cut everything before
them; update-befores ('-U') are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WRITES = ["+I", "+U"]


def last_delete(log: DataFrame) -> DataFrame:
    """Per key, the seq of its last delete."""
    return log.where(F.col("op") == F.lit("-D")).groupBy("redis_key").agg(F.max("seq").alias("__del"))


def _after_delete(rows: DataFrame, deletes: DataFrame | None, seq: str = "seq") -> DataFrame:
    if deletes is None:
        return rows
    joined = rows.join(deletes, "redis_key", "left")
    return joined.where(F.col("__del").isNull() | (F.col(seq) > F.col("__del"))).drop("__del")


def string_values(log: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Per string key: the value of the last counted write (may be null) and its seq."""
    w = log.where((F.col("value_type") == F.lit("string")) & F.col("op").isin(*WRITES))
    latest = w.groupBy("redis_key").agg(F.max_by("str_value", "seq").alias("value"), F.max("seq").alias("last_seq"))
    return _after_delete(latest, deletes, "last_seq")


def hash_values(log: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Per hash key: every field ever set (after the last delete) with its latest value."""
    w = log.where((F.col("value_type") == F.lit("hash")) & F.col("op").isin(*WRITES) & F.col("hash_value").isNotNull())
    fields = w.select("redis_key", "seq", F.explode("hash_value").alias("field", "value"))
    latest = fields.groupBy("redis_key", "field").agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))
    latest = _after_delete(latest, deletes)
    return latest.groupBy("redis_key").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))


def list_values(log: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Per list key: elements pushed one at a time to the front, newest first."""
    w = log.where((F.col("value_type") == F.lit("list")) & F.col("op").isin(*WRITES) & F.col("list_value").isNotNull())
    elems = w.select("redis_key", "seq", F.posexplode("list_value").alias("pos", "item")).where(F.col("item").isNotNull())
    elems = _after_delete(elems, deletes)
    grouped = elems.groupBy("redis_key").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("seq")).alias("s"), (-F.col("pos")).alias("p"), "item"))).alias("r")
    )
    return grouped.select("redis_key", F.transform("r", lambda x: x["item"]).alias("items"))


def set_values(log: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Per set key: distinct members sorted by code point."""
    w = log.where((F.col("value_type") == F.lit("set")) & F.col("op").isin(*WRITES) & F.col("list_value").isNotNull())
    members = w.select("redis_key", "seq", F.explode("list_value").alias("member")).where(F.col("member").isNotNull())
    latest = members.groupBy("redis_key", "member").agg(F.max("seq").alias("seq"))
    latest = _after_delete(latest, deletes)
    return latest.groupBy("redis_key").agg(F.array_sort(F.collect_list("member")).alias("members"))


def apply_changelog(log: DataFrame) -> DataFrame:
    """The store after a changelog: one row per key holding a value, in its type's column."""
    deletes = last_delete(log)
    types = log.groupBy("redis_key").agg(F.first("value_type").alias("value_type"))
    strings = string_values(log, deletes).select(
        "redis_key", F.col("value").alias("str_value"), F.lit(None).cast("map<string,string>").alias("hash_value"),
        F.lit(None).cast("array<string>").alias("list_value"),
    )
    hashes = hash_values(log, deletes).where(F.size("fields") > 0).select(
        "redis_key", F.lit(None).cast("string").alias("str_value"), F.col("fields").alias("hash_value"),
        F.lit(None).cast("array<string>").alias("list_value"),
    )
    lists = list_values(log, deletes).select(
        "redis_key", F.lit(None).cast("string").alias("str_value"), F.lit(None).cast("map<string,string>").alias("hash_value"),
        F.col("items").alias("list_value"),
    )
    sets = set_values(log, deletes).select(
        "redis_key", F.lit(None).cast("string").alias("str_value"), F.lit(None).cast("map<string,string>").alias("hash_value"),
        F.col("members").alias("list_value"),
    )
    held = strings.unionByName(hashes).unionByName(lists).unionByName(sets)
    return held.join(types, "redis_key").select("redis_key", "value_type", "str_value", "hash_value", "list_value")
