"""Writing click rows to a database table over JDBC: plain appends, and an exactly-once
micro-batch sink that commits each batch in one database transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _options(url: str, table: str, driver: str | None, extra: dict | None) -> dict:
    opts = {"url": url, "dbtable": table}
    if driver:
        opts["driver"] = driver
    opts.update(extra or {})
    return opts


def append_rows(df: DataFrame, url: str, table: str, driver: str | None = None, batch_size: int = 1000,
                options: dict | None = None) -> None:
    """Append every row as delivered, in JDBC batches of ``batch_size`` per task."""
    df.write.format("jdbc").options(**_options(url, table, driver, options)).option("batchsize", str(batch_size)).mode(
        "append"
    ).save()


class ExactlyOnceJdbc:
    """``foreachBatch`` step: executors overwrite a staging table with the batch, then one
    transaction on the driver copies it into the target and records ``(query, batch_id)``
    in a commit table. A batch whose id is already recorded (a replay after a failure) is
    skipped, so each row lands once. The commit table is
    ``(query_name VARCHAR, batch_id BIGINT, PRIMARY KEY (query_name, batch_id))``.
    """

    def __init__(self, url: str, table: str, query_name: str, driver: str | None = None,
                 commits_table: str = "stream_commits", options: dict | None = None):
        self.url, self.table, self.query_name = url, table, query_name
        self.driver, self.commits, self.options = driver, commits_table, options or {}
        self.stage = f"{table}_stage_{query_name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self._committed(spark, batch_id):
            return
        batch.write.format("jdbc").options(**_options(self.url, self.stage, self.driver, self.options)).option(
            "truncate", "true"
        ).mode("overwrite").save()
        self._copy(spark, batch_id, batch.columns)

    def _connect(self, spark):
        jvm = spark.sparkContext._jvm
        if self.driver:
            jvm.java.lang.Class.forName(self.driver)
        props = jvm.java.util.Properties()
        for k, v in self.options.items():
            props.setProperty(k, str(v))
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _committed(self, spark, batch_id: int) -> bool:
        conn = self._connect(spark)
        try:
            st = conn.prepareStatement(f"SELECT 1 FROM {self.commits} WHERE query_name = ? AND batch_id = ?")
            st.setString(1, self.query_name)
            st.setLong(2, batch_id)
            return bool(st.executeQuery().next())
        finally:
            conn.close()

    def _copy(self, spark, batch_id: int, columns: list[str]) -> None:
        cols = ", ".join(columns)
        conn = self._connect(spark)
        try:
            conn.setAutoCommit(False)
            conn.createStatement().executeUpdate(f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {self.stage}")
            st = conn.prepareStatement(f"INSERT INTO {self.commits} (query_name, batch_id) VALUES (?, ?)")
            st.setString(1, self.query_name)
            st.setLong(2, batch_id)
            st.executeUpdate()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()
