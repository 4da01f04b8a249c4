"""Both click topics landed together: nothing is lost, whatever the batches and restarts."""

import shutil

import pytest
from eventide.sources.tables import read_stream, read_table
from eventide.streaming.ingest import ClickTopics, click_topics_ingest, start_click_topics


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def parts(spark, sf001, tmp_path):
    """The same tables with the messages in four files."""
    read_table(spark, sf001, "topic_messages").repartition(4, "kafka_offset").write.parquet(f"{tmp_path}/topic_messages.parquet")
    shutil.copy(f"{sf001}/schema_registry.parquet", tmp_path)
    return str(tmp_path)


def test_batches_and_restarts_change_nothing(spark, sf001, parts):
    step = ClickTopics(f"{parts}/out", parts)
    for _ in range(2):
        stream = read_stream(spark, parts, "topic_messages", 1)
        start_click_topics(stream, step, f"{parts}/checkpoint").awaitTermination()
    assert rows(step.balance(spark)) == rows(click_topics_ingest(spark, sf001))
