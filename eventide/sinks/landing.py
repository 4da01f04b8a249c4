"""Landing a stream into a catalog table partitioned by day and hour, with partition
commit: register each new partition, optionally merge its files, then write a success
marker once the watermark has passed the partition's end.

Every micro-batch writes each touched partition as exactly one file named after the batch
id, so a replayed batch finds its files already in place and adds nothing; together with
the stream checkpoint this gives each message exactly once in the table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks import fs

PARTITIONS = ["day", "hour"]


def with_day_hour(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``day`` ('yyyy-MM-dd') and ``hour`` ('HH') text of ``ts`` in UTC."""
    return df.withColumn("day", F.date_format(ts, "yyyy-MM-dd")).withColumn("hour", F.date_format(ts, "HH"))


def create_table(spark: SparkSession, table: str, location: str, columns_ddl: str) -> None:
    """Create the partitioned table if absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}, day STRING, hour STRING) "
        f"USING parquet PARTITIONED BY (day, hour) LOCATION '{location}'"
    )


class PartitionCommitter:
    """The per-batch write and commit step of a partitioned landing job.

    ``merge`` makes each committed partition hold one Snappy Parquet file: the partition's
    files are merged into a new folder, the row count is verified, the success marker is
    written there, and only then does the catalog partition point at it. The old files stay
    where they were, so readers never see a partly merged partition.
    """

    def __init__(self, table: str, location: str, ts: str = "ts", delay_seconds: int = 0, merge: bool = False):
        self.table = table
        self.location = location.rstrip("/")
        self.ts = ts
        self.delay = dt.timedelta(seconds=delay_seconds)
        self.merge = merge
        self._locations: dict[tuple[str, str], str] = {}
        self._marked: set[tuple[str, str]] = set()

    # -- state kept next to the table so a restarted job resumes its commits
    def _state(self, name: str) -> str:
        return f"{self.location}/_commit/{name}"

    def _watermark(self, spark: SparkSession) -> dt.datetime | None:
        latest = fs.latest_entry(spark, self._state("watermark"))
        return dt.datetime.fromisoformat(latest[1]) if latest else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stage = f"{self.location}/_staging/{batch_id}-{uuid.uuid4().hex}"
        rows = with_day_hour(batch, self.ts)
        rows.repartition(*PARTITIONS).write.partitionBy(*PARTITIONS).option("compression", "snappy").parquet(stage)
        registered = self._registered(spark)
        staged, new = [], []
        for day_dir in fs.list_dirs(spark, stage):
            for hour_dir in fs.list_dirs(spark, day_dir):
                part = (day_dir.rsplit("day=", 1)[1], hour_dir.rsplit("hour=", 1)[1])
                where = self._location_of(spark, *part) if part in registered else None
                if where is None:
                    where = f"{self.location}/day={part[0]}/hour={part[1]}"
                    new.append((part, where))
                    self._locations[part] = where
                staged.append((hour_dir, where))
        if new:
            specs = " ".join(f"PARTITION (day='{d}', hour='{h}') LOCATION '{w}'" for (d, h), w in new)
            spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {specs}")
        for hour_dir, where in staged:
            for i, (path, _) in enumerate(fs.list_files(spark, hour_dir)):
                fs.rename(spark, path, f"{where}/part-{batch_id:010d}-{i:03d}.snappy.parquet")
        latest = batch.agg(F.max(self.ts)).first()[0]
        mark = self._watermark(spark)
        if latest is not None:
            latest = latest.replace(tzinfo=None) - self.delay
            if mark is None or latest > mark:
                mark = latest
                fs.add_entry(spark, self._state("watermark"), batch_id, mark.isoformat())
        if mark is not None:
            self.commit_ready(spark, mark)

    def _registered(self, spark: SparkSession) -> set[tuple[str, str]]:
        out = set()
        for row in spark.sql(f"SHOW PARTITIONS {self.table}").collect():
            spec = dict(kv.split("=", 1) for kv in row[0].split("/"))
            out.add((spec["day"], spec["hour"]))
        return out

    def commit_ready(self, spark: SparkSession, watermark: dt.datetime) -> list[tuple[str, str]]:
        """Commit every partition whose hour ended at or before ``watermark``.

        All ready partitions are merged by one job (when ``merge``), their row counts are
        compared partition by partition, and only then are they repointed and marked.
        """
        ready = []
        for part in sorted(self._registered(spark)):
            end = dt.datetime.fromisoformat(f"{part[0]}T{part[1]}:00:00") + dt.timedelta(hours=1)
            if end > watermark:
                continue
            where = self._location_of(spark, *part) or f"{self.location}/day={part[0]}/hour={part[1]}"
            files = fs.list_files(spark, where)
            marked = part in self._marked or fs.exists(spark, f"{where}/_SUCCESS")
            if marked and (not self.merge or len(files) <= 1):
                self._marked.add(part)
                continue
            ready.append((part, where, [p for p, _ in files]))
        if self.merge:
            to_merge = [(part, files) for part, _, files in ready if len(files) > 1]
            moved = self._merge_all(spark, to_merge) if to_merge else {}
        else:
            moved = {}
        for part, where, _ in ready:
            fs.write_text(spark, f"{moved.get(part, where)}/_SUCCESS", "", overwrite=False)
            self._marked.add(part)
        return [part for part, _, _ in ready]

    def _location_of(self, spark: SparkSession, day: str, hour: str) -> str | None:
        """The current folder of a registered partition."""
        part = (day, hour)
        if part in self._locations:
            return self._locations[part]
        for r in spark.sql(f"DESCRIBE FORMATTED {self.table} PARTITION (day='{day}', hour='{hour}')").collect():
            if r[0] == "Location":
                self._locations[part] = r[1]
                return r[1]
        return None

    def _merge_all(self, spark: SparkSession, parts: list[tuple[tuple[str, str], list[str]]]) -> dict:
        """Merge each partition's files into one file under a new folder, verify the row
        counts per partition, then point the catalog at the merged folders."""
        files = [f for _, fl in parts for f in fl]
        path = F.col("_metadata.file_path")
        data = (
            spark.read.parquet(*files)
            .withColumn("day", F.regexp_extract(path, r"day=([^/]+)/", 1))
            .withColumn("hour", F.regexp_extract(path, r"hour=([^/]+)/", 1))
        )
        root = f"{self.location}/_merged/{uuid.uuid4().hex}"
        data.repartition(*PARTITIONS).write.partitionBy(*PARTITIONS).option("compression", "snappy").parquet(root)
        before = {(r[0], r[1]): r[2] for r in data.groupBy(*PARTITIONS).count().collect()}
        merged = spark.read.schema(data.schema).option("basePath", root).parquet(root)
        after = {(r[0], r[1]): r[2] for r in merged.groupBy(*PARTITIONS).count().collect()}
        if before != after:
            raise RuntimeError(f"merged row counts differ from the inputs in {root}")
        moved = {}
        for (day, hour), _ in parts:
            target = f"{root}/day={day}/hour={hour}"
            spark.sql(f"ALTER TABLE {self.table} PARTITION (day='{day}', hour='{hour}') SET LOCATION '{target}'")
            self._locations[(day, hour)] = target
            moved[(day, hour)] = target
        return moved
