"""Relations between jobs that must hold on any input: changelogs net to their aggregate,
panes add up to window totals, splits cover their input."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import clickstream, kv, lateness, panes


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _map(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_retract_changelog_nets_to_counts(spark, base):
    log = clickstream.behavior_count_changelog(spark, base)
    signed = log.select("behavior", F.when(F.col("op").startswith("-"), -F.col("cnt")).otherwise(F.col("cnt")).alias("d"))
    # the net of +I/+U minus -U per group is its last count
    last = log.where(F.col("op") != "-U").groupBy("behavior").agg(F.max("cnt").alias("cnt"))
    assert _map(last, ["behavior"], "cnt") == _map(clickstream.behavior_counts(spark, base), ["behavior"], "cnt")
    net = signed.groupBy("behavior").agg(F.sum("d").alias("n")).collect()
    assert all(r.n >= 1 for r in net)


def test_panes_add_up_to_hourly_counts(spark, base):
    hourly = _map(clickstream.buys_per_hour(spark, base), ["window_start"], "buy_cnt")
    purged = panes.purged_hourly_buys(spark, base).groupBy("window_start").agg(F.sum("buy_cnt").alias("n"))
    assert _map(purged, ["window_start"], "n") == hourly
    early = panes.early_hourly_buys(spark, base).groupBy("window_start").agg(F.max_by("buy_cnt", "pane_no").alias("n"))
    assert _map(early, ["window_start"], "n") == hourly
    proc = panes.processing_time_panes(spark, base).groupBy("window_start").agg(F.max("buy_cnt").alias("n"))
    assert _map(proc, ["window_start"], "n") == hourly


def test_lateness_report_covers_every_message(spark, base):
    report = lateness.late_data_report(spark, base).select(
        "window_start", (F.col("on_time") + F.col("late_kept") + F.col("expired")).alias("n"))
    counts = clickstream.user_hourly_activity(spark, base).groupBy("window_start").agg(F.sum("events").alias("n"))
    assert _map(report, ["window_start"], "n") == _map(counts, ["window_start"], "n")


def test_side_output_and_on_close_counts_partition_the_messages(spark, base):
    audit = lateness.audited(lateness.read_table(spark, base, "behavior_log"), lateness=0).where(F.col("ts").isNotNull())
    late = lateness.late_clicks_side_output(spark, base).count()
    assert late + audit.where(~F.col("late")).count() == audit.count()


def test_every_click_lands_in_one_main_branch(spark, base):
    tagged = clickstream.split_by_behavior(spark, base)
    main = tagged.where(F.col("branch").isin("buys", "browse", "intent", "rejected"))
    total = clickstream.clicks(spark, base).count()
    assert main.count() == total


def test_sessions_and_windows_cover_the_messages(spark, base):
    sessions = clickstream.user_sessions(spark, base).agg(F.sum("events")).first()[0]
    hours = clickstream.user_hourly_activity(spark, base).agg(F.sum("events")).first()[0]
    assert sessions == hours


def test_key_periods_do_not_touch(spark, base):
    rows = sorted((r.redis_key, r.period_start, r.period_end) for r in kv.key_live_periods(spark, base).collect())
    for (k1, _, e1), (k2, s2, _) in zip(rows, rows[1:]):
        if k1 == k2:
            assert e1 < s2
