"""Orders and purchase clicks matched one to one, against a plain search and the largest matching."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from eventide.plans.matching import order_click_matching, settle
from tests.compare import data_dir, duck

HALF_HOUR = dt.timedelta(minutes=30)


def plain(orders, purchases):
    free, taken = defaultdict(list), {}
    for user, item, ts in sorted(purchases):
        free[user, item].append(ts)
    for uid, user, item, at in sorted((o for o in orders if o[3]), key=lambda o: (o[3], o[0])):
        fits = [ts for ts in free[user, item] if ts <= at <= ts + HALF_HOUR]
        if fits:
            taken[uid] = fits[0]
            free[user, item].remove(fits[0])
    return {uid: taken.get(uid) for uid, *_ in orders}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_a_plain_search(spark, scale):
    con = duck(data_dir(scale))
    orders = con.execute("SELECT order_uid, user_id, product_id, order_time::TIMESTAMP FROM order_events").fetchall()
    buys = con.execute("SELECT DISTINCT user_id, item_id, ts::TIMESTAMP FROM behavior_log WHERE behavior = 'buy' AND ts IS NOT NULL").fetchall()
    rows = order_click_matching(spark, data_dir(scale)).collect()
    assert len(rows) == len(orders)
    assert {r.order_uid: r.click_ts for r in rows} == plain(orders, buys)


def largest(orders, purchases):
    """The size of a largest matching, by augmenting paths."""
    owner = {}

    def place(o, seen):
        for p, ts in enumerate(purchases):
            if p not in seen and ts <= orders[o] <= ts + 1800:
                seen.add(p)
                if p not in owner or place(owner[p], seen):
                    owner[p] = o
                    return True
        return False

    return sum(place(o, set()) for o in range(len(orders)))


def test_no_other_choice_serves_more_orders(spark):
    pick, start = random.Random(5), dt.datetime(2025, 11, 3)
    at = lambda s: start + dt.timedelta(seconds=s)
    orders, buys, want = [], [], {}
    for user in range(40):
        mine, clicks = ([pick.randrange(0, 9000, 300) for _ in range(12)] for _ in range(2))
        clicks = sorted(set(clicks))
        orders += [(user * 100 + n, user, 1, None, at(s)) for n, s in enumerate(mine)]
        buys += [(user, 1, at(s)) for s in clicks]
        want[user] = largest(mine, clicks)
    orders.append((9999, 1, 1, None, None))
    found = settle(
        spark.createDataFrame(orders, "order_uid long, user_id long, product_id long, price decimal(32,2), order_time timestamp"),
        spark.createDataFrame(buys, "user_id long, item_id long, ts timestamp"),
    ).collect()
    got = defaultdict(int)
    for r in found:
        got[r.user_id] += r.click_ts is not None
    assert len(found) == len(orders) and got == want
