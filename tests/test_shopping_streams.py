"""Streams that correct themselves: late rows, carts that are paid in time or not, feeds of different speed."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from eventide.sources.tables import USER_BEHAVIOR
from eventide.streaming import feeds, shopping
from tests.oracle import TABLES, assert_same_rows

TYPED, LINES = feeds.FEEDS


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """A few users who view, put into carts and buy the same few items, far out of order."""
    rnd = random.Random(2)
    folder = str(tmp_path_factory.mktemp("busy"))
    rows = []
    for line in range(600):
        late = rnd.choice((0, 0, 1, 30, 1500))
        action = rnd.choice(("pv", "cart", "cart", "buy", "fav", None))
        rows.append((line, rnd.choice((1, 1, 2, None)), rnd.choice((7, 8, None)), 1, action, rnd.choice((40 * line - late,) * 9 + (None,))))
    names = ("line_no", "user_id", "item_id", "category_id", "behavior", "ts_s")
    ordered = [tuple(dict(zip(names, row))[f] for f in USER_BEHAVIOR.fieldNames()) for row in rows]
    for name, table in (("user_behavior", spark.createDataFrame(ordered, USER_BEHAVIOR)), *((n, spark.range(1)) for n in TABLES[1:])):
        pq.write_table(table.toArrow(), f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("parts", [1, 4])
@pytest.mark.parametrize("job, sql", [
    (shopping.shopping_sessions_stream, shopping.SHOPPING_SESSIONS_SQL),
    (shopping.cart_reminders_stream, shopping.CART_REMINDERS_SQL),
], ids=["sessions", "reminders"])
def test_late_rows_and_cuts(spark, busy, job, sql, parts):
    assert_same_rows(job(spark, busy, parts=parts), sql, busy)


def test_late_rows_join_sessions(spark, busy):
    """Whole users arrive backwards or by item, so that most sessions are joined later."""
    got = shopping.shopping_sessions_stream(spark, busy, parts=2, order_col="item_id")
    assert_same_rows(got, shopping.SHOPPING_SESSIONS_SQL.replace("FROM user_behavior WHERE", "FROM user_behavior WHERE item_id IS NOT NULL AND"), busy)


@pytest.mark.parametrize("schedule", [(TYPED, TYPED, LINES), (LINES, TYPED, LINES)], ids=["lines-last", "in-turns"])
def test_a_slow_feed_loses_no_rows(spark, sf_small, schedule):
    assert_same_rows(feeds.top_items_two_feeds_stream(spark, sf_small, schedule), feeds.TOP_ITEMS_TWO_FEEDS_SQL, sf_small)
