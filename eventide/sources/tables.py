"""Declared schemas of the shop's click-stream tables and their readers.

Every table is read with its declared schema, never inferred, so a job fails early when a
feed changes shape. All times are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import prepare

_PERSON = "struct<id: bigint, name: string, age: int, sex: string>"

SCHEMAS: dict[str, str] = {
    # typed click events, one row per delivered message
    "behavior_log": "user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp, "
    "proc_ts timestamp, kafka_partition int, kafka_offset bigint",
    # raw messages of the user_behavior, user_behavior_avro and device_logs topics
    "topic_messages": "topic string, kafka_partition int, kafka_offset bigint, msg_key binary, "
    "msg_value binary, kafka_ts timestamp",
    "schema_registry": "schema_id int, subject string, version int, schema_json string",
    "category_dim": "sub_category_id bigint, parent_category_id bigint",
    "order_events": "order_uid bigint, user_id bigint, product_id bigint, price decimal(32,2), "
    "order_status string, order_time timestamp",
    "traffic_captures": "id bigint, device_id string, car_no string, take_photo_at string, num int",
    "cdc_changes": f"server_id int, db string, table_name string, op string, before {_PERSON}, "
    f"after {_PERSON}, ts_ms bigint, log_file string, log_pos bigint",
    "metric_samples": "seq bigint, job string, metrics string, labels map<string,string>, "
    "groupingkeys map<string,string>, value double, sample_ts timestamp",
    "kv_writes": "seq bigint, redis_key string, value_type string, op string, str_value string, "
    "hash_value map<string,string>, list_value array<string>, ttl_s int, write_ts timestamp",
    "rule_updates": "seq bigint, category_id bigint, payload string, received_at timestamp",
    "server_logs": "log_timestamp bigint, ip string, fields map<string,string>, message string",
}

MESSAGE_ID = ["kafka_partition", "kafka_offset"]
ARRIVAL_ORDER = ["proc_ts", "kafka_partition", "kafka_offset"]


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> T.StructType:
    """Declared schema of a table."""
    return T._parse_datatype_string(SCHEMAS[name])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the folder ``base`` with its declared schema."""
    prepare(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_stream(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """The same table read as a stream of files. If the table is a folder, files added to it
    join later micro-batches. Either limit bounds a micro-batch, by its files or by their bytes."""
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    # A pattern, because a stream takes a plain path for a folder and this may be a single file.
    return reader.parquet(f"{table_path(base, name)[:-1]}[t]")


def distinct_messages(df: DataFrame, *cols: str | Column, key: list[str] = MESSAGE_ID) -> DataFrame:
    """One row per message.

    Replayed messages are identical in every column, so the caller's filters may run before
    this step, only the named columns travel through the shuffle, and a plain ``distinct``
    over them (a hash aggregate on the keys, no sort) removes the copies.
    """
    names = [c for c in key]
    extra = [c for c in cols if not (isinstance(c, str) and c in names)]
    return df.select(*names, *extra).distinct()


def exactly(col: str, value: str) -> Column:
    """Equality with no trimming or case folding; null never matches."""
    return F.col(col) == F.lit(value)
