"""Word counts over application log messages (``server_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import space_tokens
from eventide.functions.time import epoch_seconds
from eventide.operators.running import DEFAULT_TARGET_ROWS, Run, running
from eventide.sources.tables import read_table

YEAR_10000 = 253_402_300_800  # epoch seconds


def words(lines: DataFrame) -> DataFrame:
    """One row per token occurrence with its line's time and position in the line."""
    return lines.select(
        epoch_seconds("log_timestamp").alias("log_ts"),
        F.xxhash64("log_timestamp", "ip", "message").alias("line_key"),
        F.posexplode(space_tokens("message")).alias("pos", "word"),
    )


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Case-sensitive occurrences of every space-separated word; map-side partial counts
    keep frequent words cheap."""
    lines = read_table(spark, base, "server_logs").select(F.explode(space_tokens("message")).alias("word"))
    return lines.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_running(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The streaming word count's output: per occurrence, the word's count so far in log
    order (time ascending with unknown times last, then position in the line)."""
    return numbered(words(read_table(spark, base, "server_logs")), target_rows)


def numbered(occurrences: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The ``occurrences`` of words, each with the word's count so far in log order. A frequent
    word is cut into stretches of time, so its occurrences never meet in one task."""
    w = occurrences.withColumn("__late", F.col("log_ts").isNull())
    out = running(
        w, ["word"], [F.col("__late"), F.col("log_ts"), F.col("line_key"), F.col("pos")], F.col("log_ts"),
        [Run("running_cnt", "count")], target_rows, nulls_last=True,
    )
    return out.select("word", "log_ts", F.col("running_cnt").cast("long").alias("running_cnt"))


def service_health_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Lines, errors and the 95th percentile of response times per service and hour.

    Lines are first counted per response time, so the percentile is exact and a busy service's
    lines never meet in one task."""
    stamp = F.col("log_timestamp")
    seconds = F.when(stamp >= 100_000_000_000, F.expr("log_timestamp div 1000")).otherwise(stamp)
    rows = read_table(spark, base, "server_logs").select(
        F.col("fields")["service"].alias("service"),
        F.timestamp_seconds(seconds - seconds % 3600).alias("hour_start"),
        F.when(F.col("fields")["latency_ms"].rlike(r"^[0-9]{1,18}\z"), F.col("fields")["latency_ms"]).cast("long").alias("latency"),
        F.coalesce(F.lower(F.col("fields")["level"]) == "error", F.lit(False)).cast("long").alias("error"),
        F.coalesce(F.col("fields")["status"].rlike(r"^5[0-9][0-9]\z"), F.lit(False)).cast("long").alias("server_error"),
        seconds.alias("seconds"),
    ).where((F.col("seconds") >= 0) & (F.col("seconds") < YEAR_10000) & F.col("service").isNotNull())
    group = ["service", "hour_start"]
    counts = rows.groupBy(*group, "latency").agg(
        F.count(F.lit(1)).alias("n"), F.sum("error").alias("errors"), F.sum("server_error").alias("server_errors")
    )
    timed = F.when(F.col("latency").isNotNull(), F.col("n")).otherwise(0)
    hour = Window.partitionBy(*group)
    counts = counts.withColumn("up_to", F.sum(timed).over(hour.orderBy("latency"))).withColumn("timed", F.sum(timed).over(hour))
    return counts.groupBy(*group).agg(
        F.sum("n").alias("lines"), F.sum("errors").alias("error_lines"), F.sum("server_errors").alias("server_errors"),
        F.min(F.when(F.col("up_to") * 100 >= F.col("timed") * 95, F.col("latency"))).alias("p95_latency_ms"),
    )


# ---------------------------------------------------------------------------- reference SQL

_TOKENS = """
WITH t AS (SELECT CASE WHEN log_timestamp > 100000000000 THEN log_timestamp // 1000 ELSE log_timestamp END AS log_ts,
                  unnest(string_split(message, ' ')) AS word
           FROM server_logs WHERE message IS NOT NULL)
"""

WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY word"

WORD_COUNT_RUNNING_SQL = _TOKENS + """
SELECT word, log_ts, row_number() OVER (PARTITION BY word ORDER BY log_ts NULLS LAST) AS running_cnt
FROM t WHERE word <> ''
"""

SERVICE_HEALTH_HOURLY_SQL = """
WITH l AS (SELECT CASE WHEN log_timestamp >= 100000000000 THEN log_timestamp // 1000 ELSE log_timestamp END AS s,
                  element_at(fields, 'service')[1] AS service, element_at(fields, 'level')[1] AS level,
                  element_at(fields, 'status')[1] AS status, element_at(fields, 'latency_ms')[1] AS latency FROM server_logs)
SELECT service, to_timestamp(s - s % 3600) AS hour_start, count(*) AS lines,
       count(*) FILTER (lower(level) = 'error') AS error_lines,
       count(*) FILTER (regexp_full_match(status, '5[0-9][0-9]')) AS server_errors,
       quantile_disc(CASE WHEN regexp_full_match(latency, '[0-9]{1,18}') THEN CAST(latency AS BIGINT) END, 0.95) AS p95_latency_ms
FROM l WHERE s >= 0 AND s < 253402300800 AND service IS NOT NULL GROUP BY 1, 2
"""
