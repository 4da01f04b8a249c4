"""Gauge samples (``metric_samples``) pushed to a metrics gateway or a message queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import map_text
from eventide.sources.tables import read_table


def latest_series(samples: DataFrame) -> DataFrame:
    """The latest sample of every series, with its labels as text and as a map."""
    keyed = samples.select(
        "job", map_text("groupingkeys").alias("grouping"), F.col("metrics").alias("metric"), map_text("labels").alias("labels"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"), "seq", F.col("labels").alias("label_map"),
    )
    return keyed.groupBy("job", "grouping", "metric", "labels").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("last_seq"), F.max_by("label_map", "seq").alias("label_map")
    )


def gauge_push_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per series (job, grouping, metric, labels; maps compared as entry sets) the value
    of its latest sample, a null value counting as 0. Rows of one (job, grouping) form one
    push body that replaces the group's previous contents."""
    return latest_series(read_table(spark, base, "metric_samples")).drop("label_map")


def push_bodies(series: DataFrame) -> DataFrame:
    """One text body per (job, grouping) in the gateway's text format, one line per
    series. Backslashes, quotes and line breaks in label values are escaped."""
    quoted = "concat(e.key, '=\"', replace(replace(replace(coalesce(e.value, ''), '\\\\', '\\\\\\\\'), '\"', '\\\\\"'), '\\n', '\\\\n'), '\"')"
    labels = F.expr(f"array_join(transform(array_sort(map_entries(label_map)), e -> {quoted}), ',')")
    shown = F.when(F.size("label_map") > 0, F.concat(F.lit("{"), labels, F.lit("}"))).otherwise("")
    line = F.concat("metric", shown, F.lit(" "), F.col("value").cast("string"), F.lit("\n"))
    return series.groupBy("job", "grouping").agg(F.array_join(F.array_sort(F.collect_list(line)), "").alias("body"))


def gauge_push_bodies(spark: SparkSession, base: str) -> DataFrame:
    """The text body pushed per job and grouping: one line per series."""
    return push_bodies(latest_series(read_table(spark, base, "metric_samples")))


def queue_json_publish(spark: SparkSession, base: str) -> DataFrame:
    """Each sample's label map alone as one JSON message; a null map is the text 'null'."""
    s = read_table(spark, base, "metric_samples")
    return s.select("seq", F.coalesce(F.to_json("labels"), F.lit("null")).alias("message"))


# ---------------------------------------------------------------------------- reference SQL

_MAP_TEXT = "array_to_string(list_sort(list_transform(map_entries(coalesce({m}, MAP {{}})), lambda e: e.key || '=' || coalesce(e.value, ''))), ',')"

GAUGE_PUSH_GROUPS_SQL = f"""
SELECT job, {_MAP_TEXT.format(m='groupingkeys')} AS grouping, metrics AS metric, {_MAP_TEXT.format(m='labels')} AS labels,
       arg_max(coalesce(value, 0.0), seq) AS value, max(seq) AS last_seq
FROM metric_samples GROUP BY 1, 2, 3, 4
"""
