"""Jobs that follow each user's shopping while the behaviour feed streams in.

Sessions are corrected when late rows extend or join them; reminders of unpaid carts are sent once, on
time. Both keep what they need from earlier batches in keyed tables, read as they were before the
batch, so that a repeated batch and a restarted job give the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.keyed import key_by, tasks_for
from eventide.operators.lateness import ARRIVAL_BUCKET, watermark_before
from eventide.operators.prefix import line_bucket, running_agg
from eventide.operators.windows import floor_div
from eventide.session import scratch_path
from eventide.sources.parsing import event_seconds, has_event_time
from eventide.sources.tables import read_table
from eventide.streaming.keyed_table import KeyedTable
from eventide.streaming.landing import stream_in_parts
from eventide.streaming.rankings import high_water
from eventide.streaming.runner import computed_once, ensure_table, read_batches, run_available, state_partitions_for

GAP_S = 600
WAIT_S = 900
DAY_S = 86_400

# ---------------------------------------------------------------------------
# Sessions

_SESSION = ("user_id bigint, start_s bigint, last_s bigint, items_viewed bigint, items_bought bigint, "
            "to_purchase_s bigint")
_ACTION = "user_id bigint, bought boolean, item_id bigint, first_s bigint, last_s bigint"


def session_starts(actions: DataFrame) -> DataFrame:
    """Add ``start_s``, the start of the session that a user's action belongs to, and ``was_start``, which
    tells whether a session began with it before the ``new`` actions came.

    An action is a span of time without a pause longer than the gap."""
    in_order = Window.partitionBy("user_id").orderBy("first_s")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)

    def begins(last_s: Column) -> Column:
        return last_s.isNull() | (F.col("first_s") - last_s > GAP_S)

    known_until = F.max(F.when(~F.col("new"), F.col("last_s"))).over(earlier)
    begun = actions.withColumns({"until": F.max("last_s").over(earlier), "was_start": ~F.col("new") & begins(known_until)})
    begun = begun.withColumn("start_s", F.when(begins(F.col("until")), F.col("first_s")))
    return begun.withColumn("start_s", F.max("start_s").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))


def sessions_writer(spark: SparkSession, root: str) -> tuple[KeyedTable, object]:
    """The table of sessions and the ``foreachBatch`` function that keeps it current.

    Each batch adds its actions to those stored: one per user, item and ten minutes, which never change later.
    Then the sessions of its users are found again, all from one shuffle by user, and those with
    new actions are written."""
    actions = KeyedTable(spark, f"{root}/actions", ["user_id", "bought", "item_id", "first_s", "last_s"], _ACTION)
    sessions = KeyedTable(spark, f"{root}/sessions", ["user_id", "start_s"], _SESSION)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("user_id").isNotNull() & has_event_time(F.col("ts_s")))
        bought = F.when(F.col("behavior") == "buy", True).when(F.col("behavior") == "pv", False)
        fresh = rows.select("user_id", bought.alias("bought"), F.when(bought.isNotNull(), F.col("item_id")).alias("item_id"),
                            floor_div(F.col("ts_s"), GAP_S).alias("slot"), "ts_s")
        actions.upsert(fresh.groupBy("user_id", "bought", "item_id", "slot").agg(
            F.min("ts_s").alias("first_s"), F.max("ts_s").alias("last_s")), batch_id)

        # An action that is stored twice changes no session.
        stored = actions.stored(batch_id + 1).withColumn("new", F.col("_batch") == batch_id)
        of_users = stored.join(stored.where("new").select("user_id").distinct(), "user_id", "left_semi")
        of_users = key_by(of_users.drop("_removed", "_batch"), ["user_id"], tasks_for(stored))
        found = session_starts(of_users)
        # A session that now starts elsewhere was extended or joined: its old row goes.
        here = F.struct("start_s", "bought", "item_id", "first_s", "last_s", "new", F.lit(False).alias("_removed"))
        gone = F.struct(F.col("first_s").alias("start_s"), F.lit(None).cast("boolean").alias("bought"), F.lit(None).cast("long").alias("item_id"),
                        "first_s", "last_s", F.lit(True).alias("new"), F.lit(True).alias("_removed"))
        moved = F.col("was_start") & (F.col("first_s") != F.col("start_s"))
        parts = found.select("user_id", F.explode(F.when(moved, F.array(here, gone)).otherwise(F.array(here))).alias("part")).select("user_id", "part.*")
        per_item = parts.groupBy("user_id", "start_s", "_removed", "bought", "item_id").agg(
            F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s"), F.max("new").alias("new"))
        current = per_item.groupBy("user_id", "start_s", "_removed").agg(
            F.max("last_s").alias("last_s"),
            F.count_if(~F.col("bought") & F.col("item_id").isNotNull()).alias("items_viewed"),
            F.count_if(F.col("bought") & F.col("item_id").isNotNull()).alias("items_bought"),
            (F.min(F.when(F.col("bought"), F.col("first_s"))) - F.col("start_s")).alias("to_purchase_s"),
            F.max("new").alias("new"))
        sessions.upsert(current.where("new"), batch_id)

    return sessions, write


def shopping_sessions_stream(spark: SparkSession, base_dir: str, parts: int = 3, order_col: str = "line_no") -> DataFrame:
    """Per user session, the number of items viewed and bought and the seconds until the first purchase.

    Every row counts, however late. ``order_col`` is the order in which the feed arrives."""
    root = scratch_path(spark, "shopping-sessions")
    sessions, writer = sessions_writer(spark, root)
    feed = read_table(spark, base_dir, "user_behavior")
    tasks = state_partitions_for(spark, feed)
    stream_in_parts(feed, "user_behavior", order_col, root, parts,
                    lambda stream: run_available(stream, f"{root}/checkpoint", writer, state_partitions=tasks))
    return sessions.read()


# ---------------------------------------------------------------------------
# Reminders of unpaid carts

_CART = "line_no bigint, user_id bigint, item_id bigint, ts_s bigint"
# Before every line and every time.
_FIRST = -(1 << 60)


def reminders_writer(spark: SparkSession, root: str, delay_ms: int = 200, wait_s: int = WAIT_S) -> tuple[KeyedTable, object]:
    """The table of carts that wait for payment, and the ``foreachBatch`` function that writes reminders to
    ``root/out`` once a cart has waited for ``wait_s`` seconds of event time.

    A purchase settles a cart if it is not older, and either stands before it in the feed or arrives
    before the reminder is due. Both are running maxima of purchase times per user and item: over the lines of the
    feed, and over the watermark at which a purchase arrives."""
    waiting = KeyedTable(spark, f"{root}/waiting", ["line_no"], _CART)
    bought = KeyedTable(spark, f"{root}/bought", ["user_id", "item_id"], "user_id bigint, item_id bigint, bought_s bigint")
    ensure_table(spark, f"{root}/progress", "max_ms bigint")
    ensure_table(spark, f"{root}/out", _CART)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = high_water(spark, root, batch_id - 1)
        rows = batch.withColumn("event_ms", event_seconds(F.col("ts_s")) * 1000)
        rows.agg(F.greatest(F.max("event_ms"), F.lit(before).cast("long")).alias("max_ms")).write.mode("overwrite").parquet(
            f"{root}/progress/batch_id={batch_id}")
        now = high_water(spark, root, batch_id)
        carried = F.lit(None if before is None else before - delay_ms).cast("long")
        actions = watermark_before(rows, "line_no", "event_ms", delay_ms).withColumn("wm", F.greatest("wm", carried)).where(
            "behavior in ('cart', 'buy') and user_id is not null and item_id is not null and ts_s is not null")

        def carts(of: DataFrame, old: bool) -> DataFrame:
            return of.select("user_id", "item_id", "line_no", F.col("ts_s").alias("at"), F.lit(0).alias("kind"),
                             F.lit(None).cast("long").alias("bought_s"), F.lit(old).alias("old"))

        def purchases(of: DataFrame, line, at, old: bool) -> DataFrame:
            return of.select("user_id", "item_id", line.alias("line_no"), at.alias("at"), F.lit(1).alias("kind"), "bought_s", F.lit(old).alias("old"))

        # Carts made up to this time are due when the purchase arrives.
        due_at = F.coalesce(floor_div(F.col("wm"), 1000) - wait_s, F.lit(_FIRST))
        new = purchases(actions.where("behavior = 'buy'").withColumnRenamed("ts_s", "bought_s"), F.col("line_no"), due_at, False)
        events = carts(actions.where("behavior = 'cart'"), False).unionByName(carts(waiting.read(batch_id), True)).unionByName(new)
        pairs = events.select("user_id", "item_id").distinct()
        earlier = purchases(bought.read(batch_id).join(pairs, ["user_id", "item_id"], "left_semi"), F.lit(_FIRST), F.lit(_FIRST), True)
        events = events.unionByName(earlier).persist()

        keys = ["user_id", "item_id"]
        by_line = running_agg(events, keys, ["line_no"], F.col("bought_s"), "max", "before_s", bucket=line_bucket("line_no", ARRIVAL_BUCKET))
        # At equal times the cart comes first: its reminder is due already.
        judged = running_agg(by_line, keys, ["at", "kind"], F.col("bought_s"), "max", "until_due_s", bucket=floor_div(F.col("at"), DAY_S))
        unpaid = F.coalesce(F.greatest("before_s", "until_due_s") < F.col("at"), F.lit(True))
        due = F.lit(False) if now is None else F.col("at") <= (now - delay_ms) // 1000 - wait_s
        judged = judged.where("kind = 0").select(
            "line_no", "user_id", "item_id", F.col("at").alias("ts_s"), "old", unpaid.alias("unpaid"), due.alias("due")).persist()
        judged.where("unpaid and due").select("line_no", "user_id", "item_id", "ts_s").write.mode("overwrite").parquet(
            f"{root}/out/batch_id={batch_id}")
        waiting.upsert(judged.where("unpaid and not due and not old"), batch_id, removed=judged.where("old and (due or not unpaid)"))
        latest = events.where("kind = 1").groupBy(*keys).agg(F.max("bought_s").alias("bought_s"), F.min("old").alias("old"))
        bought.upsert(latest.where("not old"), batch_id)
        judged.unpersist()
        events.unpersist()

    return waiting, computed_once(write)


def cart_reminders_stream(spark: SparkSession, base_dir: str, parts: int = 3) -> DataFrame:
    """The cart additions whose users are reminded because they have not paid within 15 minutes.
    The end of the feed makes all remaining ones due."""
    root = scratch_path(spark, "cart-reminders")
    waiting, writer = reminders_writer(spark, root)
    stream_in_parts(read_table(spark, base_dir, "user_behavior"), "user_behavior", "line_no", root, parts,
                    lambda stream: run_available(stream, f"{root}/checkpoint", writer))
    sent = read_batches(spark, f"{root}/out").select("line_no", "user_id", "item_id", "ts_s")
    return sent.unionByName(waiting.read())


# Reference SQL (DuckDB) for the jobs above.

SHOPPING_SESSIONS_SQL = """
WITH r AS (SELECT user_id, ts_s, behavior, item_id,
                  ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) AS pause
           FROM user_behavior WHERE user_id IS NOT NULL AND ts_s IS NOT NULL),
s AS (SELECT *, max(CASE WHEN pause IS NULL OR pause > 600 THEN ts_s END)
                OVER (PARTITION BY user_id ORDER BY ts_s RANGE UNBOUNDED PRECEDING) AS start_s FROM r)
SELECT user_id, start_s, max(ts_s) AS last_s,
       count(DISTINCT item_id) FILTER (WHERE behavior = 'pv') AS items_viewed,
       count(DISTINCT item_id) FILTER (WHERE behavior = 'buy') AS items_bought,
       min(ts_s) FILTER (WHERE behavior = 'buy') - start_s AS to_purchase_s
FROM s GROUP BY user_id, start_s
"""

CART_REMINDERS_SQL = """
WITH w AS (SELECT *, max(ts_s) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 0.2 AS wm
           FROM user_behavior)
SELECT line_no, user_id, item_id, ts_s FROM user_behavior c
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_s IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM w b
                  WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts_s >= c.ts_s
                    AND (b.line_no < c.line_no OR b.wm IS NULL OR b.wm < c.ts_s + 900))
"""
