"""Small hand-built inputs with worked-out expected results, odd rows included."""

from __future__ import annotations

import calendar
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.functions.hashing import offset_hash
from eventide.operators.prefix import line_bucket, running_agg
from eventide.operators.rolling import rolling_halving_fold, rolling_extreme_row, rolling_simple
from eventide.operators.text import first_token, tokenize, word_counts
from eventide.operators.windows import session_windows, sliding_window_agg
from eventide.plans.items import top_items_of
from eventide.plans.pages import late_views_of, replay_counts_of
from eventide.plans.sensors import sensor_window_stats_of
from eventide.plans.traffic import page_views_hourly_of
from eventide.sources.parsing import (
    decode_value,
    parse_access_log,
    parse_behavior_lines,
    parse_sensor_messages,
)
from eventide.sources.tables import STUDENTS, TOPIC_RECORDS, USER_BEHAVIOR

BASE = 1_704_067_200  # 2024-01-01 00:00:00 UTC
ITEM_OFFSETS = {7: [0, 240, 3000], 8: [30, 3700], 9: [300, 360]}


def _behavior_rows(spark):
    rows, line = [], 0
    events = sorted((off, item) for item, offs in ITEM_OFFSETS.items() for off in offs)
    for off, item in events:
        rows.append((line, 100 + line, item, 1, "pv", BASE + off))
        line += 1
    return spark.createDataFrame(rows, USER_BEHAVIOR)


def _rankings(df):
    out = {}
    for r in df.orderBy("window_end", "rank").collect():
        out.setdefault((r.window_end // 1000 - BASE), []).append((r.item_id, r.cnt))
    return out


def test_top_items_on_a_few_views(spark):
    got = _rankings(top_items_of(_behavior_rows(spark)))
    # A view counts in the twelve windows that end in the hour after it.
    expected = {300: [(7, 2), (8, 1)], 3900: [(9, 2), (7, 1), (8, 1)]}
    for end in range(600, 3001, 300):
        expected[end] = [(7, 2), (9, 2), (8, 1)]
    for end in (3300, 3600):
        expected[end] = [(7, 3), (9, 2), (8, 1)]
    for end in range(4200, 6601, 300):
        expected[end] = [(7, 1), (8, 1)]
    for end in (6900, 7200):
        expected[end] = [(8, 1)]
    assert got == expected


def test_top_items_cut_off_at_n(spark):
    got = _rankings(top_items_of(_behavior_rows(spark), n=2))
    assert got[600] == [(7, 2), (9, 2)]
    assert all(len(v) <= 2 for v in got.values())


def test_hourly_page_views(spark):
    got = {r.window_end // 1000 - BASE: r.pv for r in page_views_hourly_of(_behavior_rows(spark)).collect()}
    assert got == {3600: 6, 7200: 1}


@pytest.mark.parametrize(
    "user_id, offset",
    [(9223372036854775807, 206843804), (-5, 2798),
     (421322185, 401275712), (508399918, 401275712)],
)
def test_visitor_hash(spark, user_id, offset):
    df = spark.createDataFrame([(user_id,)], "u bigint")
    assert df.select(offset_hash(F.col("u"))).first()[0] == offset


def test_students_rolling(spark):
    rows = [(1, "ana", 21, 1, 70.0), (2, "ben", 25, 2, 60.0), (3, "cem", 30, 1, 80.0),
            (4, "dia", 28, 2, 90.0), (5, "eli", None, 1, 95.0), (6, None, 19, 1, None)]
    df = spark.createDataFrame(rows, STUDENTS)
    maxed = {r.seq: (r.name, r.age) for r in rolling_simple(
        df, "classes", "seq", "age", "max", "age", ["name", "grade"]).collect()}
    assert maxed[3] == ("ana", 30) and maxed[4] == ("ben", 28) and maxed[5] == ("ana", 30)
    best = {r.seq: (r.src_seq, r.name, r.age) for r in rolling_extreme_row(
        df, "classes", "seq", "age", True, ["name", "grade"]).collect()}
    assert best[3] == (3, "cem", 30) and best[4] == (4, "dia", 28) and best[6] == (3, "cem", 30)
    low = {r.seq: (r.src_seq, r.age) for r in rolling_extreme_row(
        df, "classes", "seq", "age", False, ["name", "grade"]).collect()}
    assert low[6] == (6, 19) and low[5] == (1, 21)
    folded = {r.seq: r.grade for r in rolling_halving_fold(df, "classes", "seq", "grade", "grade").collect()}
    assert folded == {1: 70.0, 2: 60.0, 3: 75.0, 4: 75.0, 5: 85.0, 6: 85.0}


def test_halving_fold_across_buckets_matches_sequential(spark):
    rnd = random.Random(7)
    rows = [(i, f"n{i}", 20, rnd.choice([1, 2, 2, 2]), rnd.choice([None, 40.0, 55.5, 70.0, 99.5, 100.0]))
            for i in range(300)]
    df = spark.createDataFrame(rows, STUDENTS)
    got = {r.seq: r.grade for r in rolling_halving_fold(df, "classes", "seq", "grade", "grade", 16).collect()}
    state: dict = {}
    for seq, _, _, cls, grade in rows:
        if grade is not None:
            prev = state.get(cls)
            state[cls] = grade if prev is None else (prev + grade) / 2
        want = state.get(cls)
        assert (got[seq] is None and want is None) or abs(got[seq] - want) < 1e-9


def test_running_agg_buckets_match_one_window(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", "b", "b", None]), rnd.choice([None, 1, 5, 9, -3]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    for func in ("max", "min", "sum"):
        for inclusive in (True, False):
            plain = running_agg(df, ["k"], ["seq"], F.col("v"), func, "r", inclusive)
            split = running_agg(df, ["k"], ["seq"], F.col("v"), func, "r", inclusive,
                                bucket=line_bucket("seq", 7))
            a = sorted(plain.select("seq", "r").collect())
            b = sorted(split.select("seq", "r").collect())
            assert a == b, (func, inclusive)


@pytest.mark.parametrize("method", ["panes", "ranges"])
def test_sliding_windows_match_direct_assignment(spark, method):
    rnd = random.Random(11)
    rows = [(rnd.choice(["x", "y"]), rnd.choice([rnd.randrange(0, 50_000), rnd.randrange(90_000, 91_000)]),
             rnd.choice([None, 0, 20_000, 30_000]))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, t long, lo long")
    got = {(r.k, r.window_end): r.cnt for r in sliding_window_agg(
        df, ["k"], "t", 10_000, 1_000, min_end_col="lo", method=method, range_bucket=4).collect()}
    want: dict = {}
    for k, t, lo in rows:
        for start in range((t // 1000 - 9) * 1000, t + 1, 1000):
            end = start + 10_000
            if start <= t < end and (lo is None or end >= lo):
                want[(k, end)] = want.get((k, end), 0) + 1
    assert got == want


def test_sessions_split_and_merge_at_the_gap(spark):
    rows = [(1, 0), (1, 600_000), (1, 1_200_001), (1, 1_200_001), (2, 5), (1, 5_000_000)]
    df = spark.createDataFrame(rows, "u long, t long")
    got = sorted(tuple(r) for r in session_windows(
        df, ["u"], "t", 600_000, {"n": F.count(F.lit(1))}, [F.sum("n").alias("cnt")], bucket_width=1_000_000).collect())
    assert got == [(1, 0, 1_200_000, 2), (1, 1_200_001, 1_800_001, 2),
                   (1, 5_000_000, 5_600_000, 1), (2, 5, 600_005, 1)]


def _log_line(time: str, url: str) -> str:
    return f"192.0.2.7 - - 17/05/2015:{time} +0000 GET {url}"


def test_access_log_replay_with_lateness(spark):
    # Made-up requests for the test. After 12:00:07 the watermark is 12:00:06: the request of
    # 11:49:50 is too late for all its windows, that of 11:50:08 only reaches its last one.
    times = [("12:00:01", "/a"), ("12:00:07", "/a"), ("12:00:03", "/b"), ("11:49:50", "/a"), ("11:50:08", "/a")]
    rows = [(i, _log_line(t, url)) for i, (t, url) in enumerate(times, start=1)]
    df = spark.createDataFrame([*rows, (6, "")], "line_no long, line string")
    counts = {(r.url, r.window_end): r.cnt for r in replay_counts_of(df).collect()}
    noon = calendar.timegm((2015, 5, 17, 12, 0, 0)) * 1000
    assert len(counts) == 121 + 120
    assert [counts[("/a", noon + s * 1000)] for s in (5, 10, 600, 605)] == [2, 2, 2, 1]
    assert counts[("/b", noon + 5000)] == 1
    assert [r.line_no for r in late_views_of(df).collect()] == [4]


def test_log_parser_rejects_odd_lines(spark):
    # Made-up log lines for the test, most of them deliberately malformed.
    lines = ["", "a b c", _log_line("31/02/2015", "/x").replace("17/05/2015:", ""),
             "1.1.1.1 - - 2015-05-17T10:00:00 +0000 GET /x",
             "1.1.1.1 - - 17/05/2015:24:00:00 +0000 GET /x",
             "1.1.1.1 - - 17/05/2015:10:00:00 +0800 get /x HTTP/1.1 200",
             "1.1.1.1 - - 17/05/2015:10:00:00 +0000 GET ",
             "1.1.1.1  - - 17/05/2015:10:00:00 +0000 GET /shifted"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    rows, rejects = parse_access_log(df)
    ok = {r.line_no: (r.method, r.url, r.ts.isoformat()) for r in rows.collect()}
    assert ok == {5: ("get", "/x", "2015-05-17T10:00:00")}
    assert rows.count() + rejects.count() == len(lines)


def test_behavior_parser_is_strict(spark):
    # Made-up lines for the test, covering the malformed shapes a feed may hold.
    lines = ["1,2,3,pv,1704067205", " 1,2,3,pv,1704067205", "1,2,3,pv,1704067205\r",
             "1,2,3,pv", "1,2,3,,1704067205,extra", "user_id,item_id,category_id,behavior,ts",
             "+7,-2,3,PV,0", "1,2,3000000000,pv,1", "", "9223372036854775808,1,1,pv,1"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    rows, rejects = parse_behavior_lines(df)
    got = {r.line_no: (r.user_id, r.behavior, r.ts_s) for r in rows.collect()}
    assert got == {0: (1, "pv", 1704067205), 4: (1, "", 1704067205), 6: (7, "PV", 0)}
    assert sorted(r.line_no for r in rejects.collect()) == [1, 2, 3, 5, 7, 8, 9]


def test_text_jobs_on_four_lines(spark):
    lines = ["red fox", "red hen", "red owl", "red scala"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
    toks = tokenize(df)
    assert toks.count() == 8
    assert {r.token for r in df.select(first_token(F.col("value")).alias("token")).collect()} == {"red"}
    counts = {r.word: r.cnt for r in word_counts(toks).collect()}
    assert counts["red"] == 4 and counts["scala"] == 1
    assert df.where(~F.col("value").endswith("scala")).count() == 3


def test_tokens_keep_empty_and_odd_tokens(spark):
    lines = ["", "   ", " a  b ", "x\ty", "café café", "Hello, hello"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
    got = [(r.line_no, r.pos, r.token) for r in tokenize(df).orderBy("line_no", "pos").collect()]
    assert got == [(0, 0, ""), (2, 0, ""), (2, 1, "a"), (2, 2, ""), (2, 3, "b"),
                   (3, 0, "x\ty"), (4, 0, "café"), (4, 1, "café"), (5, 0, "Hello,"), (5, 1, "hello")]


def test_sensor_window_stats_on_a_few_readings(spark):
    t0 = calendar.timegm((2024, 5, 6, 7, 8, 0))
    readings = [("sensor_2", t0 + 3, "20.0"), ("sensor_2", t0 + 9, "22.0"),
                ("sensor_2", t0 + 10, "25.5"), ("sensor_4", t0 + 19, "-3.5")]
    records = [(None, f"{i},{t},{v}".encode(), "sensor", 0, off, datetime.fromtimestamp(t, timezone.utc), 0)
               for off, (i, t, v) in enumerate(readings)]
    # Made-up malformed messages for the test: a tombstone, NaN, too few fields.
    records += [(None, None, "sensor", 0, 90, datetime.fromtimestamp(t0, timezone.utc), 0),
                (None, b"sensor_1,1704067200,NaN", "sensor", 0, 91, datetime.fromtimestamp(t0, timezone.utc), 0),
                (None, b"sensor_1,1704067200", "sensor", 0, 92, datetime.fromtimestamp(t0, timezone.utc), 0)]
    df = spark.createDataFrame(records, TOPIC_RECORDS)
    parsed, rejects = parse_sensor_messages(decode_value(df))
    stats = sensor_window_stats_of(parsed.withColumn("event_ms", F.col("ts_s") * 1000))
    got = sorted((r.id, r.cnt, round(r.avg_temp, 6), (r.window_end // 1000 - t0)) for r in stats.collect())
    assert got == [("sensor_2", 1, 25.5, 20), ("sensor_2", 2, 21.0, 10), ("sensor_4", 1, -3.5, 20)]
    assert rejects.count() == 3


def test_key_by_co_locates_keys(spark):
    from eventide.operators.keyed import key_by

    rows = [(i, f"n{i}", 20, i % 5, 50.0) for i in range(200)]
    df = key_by(spark.createDataFrame(rows, STUDENTS), ["classes"], 4)
    placed = df.select("classes", F.spark_partition_id().alias("p")).distinct()
    assert placed.groupBy("classes").count().where("count > 1").count() == 0
    assert df.count() == 200


def test_top_n_prefers_smaller_key_on_ties(spark):
    from eventide.operators.ranking import top_n

    df = spark.createDataFrame([(1, 9, 2), (1, 3, 2), (1, 5, 2), (1, 7, 1)], "w long, k long, c long")
    got = [r.k for r in top_n(df, ["w"], [F.desc("c"), F.asc("k")], 2).orderBy("rank").collect()]
    assert got == [3, 5]


def test_values_table_from_tuples_records_and_scalars(spark):
    from eventide.sources.values import values_table

    pairs = values_table(spark, [("a", 1), ("b", 2), ("c", 3), ("d", 4)], "id string, value int")
    assert pairs.count() == 4
    numbers = values_table(spark, range(1, 10))
    assert numbers.columns == ["value"] and numbers.agg(F.sum("value")).first()[0] == 45
    records = values_table(spark, [{"name": "s1", "age": 18}], "name string, age int")
    assert records.first().age == 18


def test_scan_text_keeps_lines_verbatim(spark, tmp_path):
    from eventide.sources.text import scan_text

    path = tmp_path / "lines.txt"
    path.write_text("hello world\n\n   \nend scala \n", encoding="utf-8")
    got = [r.value for r in scan_text(spark, str(path)).collect()]
    assert got == ["hello world", "", "   ", "end scala "]


def test_strict_parsing_fails_on_a_bad_line(spark):
    # Made-up lines for the test: one valid, one malformed.
    df = spark.createDataFrame([(0, "1,2,3,pv,10"), (1, "not a line")], "line_no long, line string")
    rows, _ = parse_behavior_lines(df, strict=True)
    with pytest.raises(Exception) as failure:
        rows.collect()
    assert "unparseable behaviour line" in str(failure.value)
    ok, _ = parse_behavior_lines(df.where("line_no = 0"), strict=True)
    assert ok.count() == 1


def test_halving_fold_with_many_grades_in_a_bucket(spark):
    rows = [(i, "n", 20, 1, float(i % 60 + 40)) for i in range(3 * 1200)]
    df = spark.createDataFrame(rows, STUDENTS)
    got = {r.seq: r.grade for r in rolling_halving_fold(df, "classes", "seq", "grade", "grade", 1200).collect()}
    value = None
    for seq, _, _, _, grade in rows:
        value = grade if value is None else (value + grade) / 2
        assert abs(got[seq] - value) < 1e-9


def test_times_out_of_range_do_not_stop_a_job(spark):
    # Made-up messages for the test: the first clock is broken.
    values = [b"sensor_1,9000000000000000000,20.5", b"sensor_1,1704067200,21.5"]
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(None, v, "sensor", 0, i, at, 0) for i, v in enumerate(values)], TOPIC_RECORDS)
    readings, rejects = parse_sensor_messages(decode_value(df))
    assert [r.ts is None for r in readings.orderBy("offset").collect()] == [True, False]
    assert rejects.count() == 0
    views = spark.createDataFrame(
        [(0, 1, 5, 1, "pv", 9_000_000_000_000_000_000), (1, 1, 6, 1, "pv", BASE)], USER_BEHAVIOR)
    assert {r.item_id for r in top_items_of(views).collect()} == {6}


def test_equal_times_at_a_session_start_stay_together(spark):
    rows = [(u, t) for u in range(40) for t in (0, 601_000, 601_000, 601_000, 900_000) for _ in range(20)]
    df = spark.createDataFrame(rows, "u long, t long").repartition(4)
    sessions = session_windows(df, ["u"], "t", 600_000, {"n": F.count(F.lit(1))}, [F.sum("n").alias("cnt")])
    assert {(r.session_start, r.cnt) for r in sessions.collect()} == {(0, 20), (601_000, 80)}


def test_streams_read_tables_stored_as_part_files(spark, tmp_path):
    from eventide.streaming.jobs import word_count_stream

    lines = [(i, f"word{i % 7} again") for i in range(60)]
    df = spark.createDataFrame(lines, "line_no long, value string")
    df.repartition(3).write.parquet(str(tmp_path / "text_lines.parquet"))
    counts = {r.word: r.cnt for r in word_count_stream(spark, str(tmp_path)).collect()}
    assert counts["again"] == 60 and len(counts) == 8
