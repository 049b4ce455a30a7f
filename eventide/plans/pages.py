"""Top pages: requests per page URL in ten-minute windows sliding by five seconds.

Page views are parsed access-log rows with method exactly ``GET`` whose URL does not
end in a static-asset suffix. Each view lies in 120 windows; counts are built per
five-second pane and every pane's range of windows is counted with a running sum over
range change points (parsed URLs are never null).

The late-data jobs replay the streaming job: rows arrive in ``line_no`` order, the
watermark trails the largest earlier log time by one second (over every parsed row,
before the page-view filter), and a window accepts a view for five seconds after it
fires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import lateness_class, min_accepted_end, watermark_before
from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_window_agg
from eventide.sources.parsing import parse_access_log
from eventide.sources.tables import read_table

WINDOW_MS = 600_000
SLIDE_MS = 5_000
DISORDER_MS = 1_000
LATENESS_MS = 5_000
# URL endings of static assets that are not page views (case-sensitive).
ASSET_SUFFIXES = (".css", ".js", ".png", ".ico")


def parsed_requests_of(lines: DataFrame) -> DataFrame:
    """Parsed requests of raw ``(line_no, line)`` log rows, with ``event_ms``."""
    rows, _ = parse_access_log(lines)
    return rows.withColumn("event_ms", F.unix_millis("ts"))


def parsed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_requests_of(read_table(spark, base_dir, "access_log"))


def page_view_filter(rows: DataFrame, method: str = "GET") -> DataFrame:
    """Requests with exactly ``method`` whose URL does not end in an asset suffix."""
    is_asset = F.lit(False)
    for suffix in ASSET_SUFFIXES:
        is_asset = is_asset | F.col("url").endswith(F.lit(suffix))
    return rows.where((F.col("method") == F.lit(method)) & ~is_asset)


def url_window_counts(views: DataFrame, min_end_col: str | None = None) -> DataFrame:
    counts = sliding_window_agg(
        views, ["url"], "event_ms", WINDOW_MS, SLIDE_MS, min_end_col=min_end_col, method="ranges"
    )
    return counts.select("window_end", "url", "cnt")


def rank_urls(counts: DataFrame, n: int = 5) -> DataFrame:
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("url")], n)
    return ranked.select("window_end", "rank", "url", "cnt")


def page_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per URL in every ten-minute window sliding by five seconds."""
    views = page_view_filter(parsed_requests(spark, base_dir)).select("url", "event_ms")
    return url_window_counts(views)


def top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most requested page URLs in every window, all views counted."""
    return rank_urls(page_view_counts(spark, base_dir))


def requests_with_watermark_of(lines: DataFrame) -> DataFrame:
    """Parsed requests with ``wm``, the watermark in force before each one."""
    return watermark_before(parsed_requests_of(lines), "line_no", "event_ms", DISORDER_MS)


def requests_with_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests_with_watermark_of(read_table(spark, base_dir, "access_log"))


def replay_counts_of(lines: DataFrame) -> DataFrame:
    """Per-URL window counts of the accepted views of raw log rows replayed in order."""
    views = page_view_filter(requests_with_watermark_of(lines)).select(
        "url", "event_ms", min_accepted_end(F.col("wm"), LATENESS_MS).alias("min_end")
    )
    return url_window_counts(views, "min_end")


def late_views_of(lines: DataFrame) -> DataFrame:
    """Page views of raw log rows that every one of their windows refuses."""
    views = page_view_filter(requests_with_watermark_of(lines))
    outcome = lateness_class(F.col("event_ms"), F.col("wm"), WINDOW_MS, SLIDE_MS, LATENESS_MS)
    late = views.where(outcome == F.lit("side_output"))
    return late.select("line_no", "ip", "user_id", "ts", "method", "url")


def page_views_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final per-URL window counts after late views are merged and refused ones left out."""
    return replay_counts_of(read_table(spark, base_dir, "access_log"))


def top_pages_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five URLs per window over the accepted views, as the late-aware job ends."""
    return rank_urls(page_views_replay(spark, base_dir))


def access_lateness_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page view classified as on time, late but accepted, or side output."""
    views = page_view_filter(requests_with_watermark(spark, base_dir))
    outcome = lateness_class(F.col("event_ms"), F.col("wm"), WINDOW_MS, SLIDE_MS, LATENESS_MS)
    return views.select("line_no", outcome.alias("outcome"), "wm")


def late_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views that every one of their windows refused as too late."""
    return late_views_of(read_table(spark, base_dir, "access_log"))


# Reference SQL (DuckDB) for the jobs above.

_PARSED_SQL = """
WITH p AS (SELECT line_no, string_split(line, ' ') AS f FROM access_log),
t AS (
  SELECT line_no, len(f) AS n, f[1] AS ip, f[2] AS user_id,
    CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
    f[6] AS method, f[7] AS url
  FROM p
)
SELECT line_no, ip, user_id, ts, method, url, epoch_ms(ts) AS t FROM t
WHERE n >= 7 AND length(url) > 0 AND ts IS NOT NULL
"""

_VIEW_FILTER = """method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js')
  OR suffix(url, '.png') OR suffix(url, '.ico'))"""

PAGE_VIEW_COUNTS_SQL = f"""
SELECT (t // 5000 + i) * 5000 AS window_end, url, count(*)::BIGINT AS cnt
FROM ({_PARSED_SQL}) v, range(1, 121) AS r(i)
WHERE {_VIEW_FILTER}
GROUP BY ALL
"""

_RANKED = """
SELECT window_end, rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url)::BIGINT AS rank
  FROM ({counts})
) WHERE rank <= 5
"""

TOP_PAGES_SQL = _RANKED.format(counts=PAGE_VIEW_COUNTS_SQL)

_WITH_WM = f"""
SELECT *, max(t) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
FROM ({_PARSED_SQL})
"""

PAGE_VIEWS_REPLAY_SQL = f"""
SELECT (t // 5000 + i) * 5000 AS window_end, url, count(*)::BIGINT AS cnt
FROM ({_WITH_WM}) v, range(1, 121) AS r(i)
WHERE {_VIEW_FILTER} AND (wm IS NULL OR (t // 5000 + i) * 5000 - 1 + 5000 > wm)
GROUP BY ALL
"""

TOP_PAGES_LATE_SQL = _RANKED.format(counts=PAGE_VIEWS_REPLAY_SQL)

ACCESS_LATENESS_CLASSES_SQL = f"""
SELECT line_no,
  CASE WHEN wm IS NULL OR wm < (t // 5000 + 1) * 5000 - 1 THEN 'on_time'
       WHEN (t // 5000 + 120) * 5000 - 1 + 5000 > wm THEN 'late'
       ELSE 'side_output' END AS outcome,
  wm
FROM ({_WITH_WM}) WHERE {_VIEW_FILTER}
"""

LATE_SIDE_OUTPUT_SQL = f"""
SELECT line_no, ip, user_id, ts, method, url
FROM ({_WITH_WM})
WHERE {_VIEW_FILTER} AND wm IS NOT NULL AND (t // 5000 + 120) * 5000 - 1 + 5000 <= wm
"""


def top_pages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One printable text block per window listing its five most requested URLs."""
    from eventide.functions.report import URL_LABEL, window_report

    return window_report(top_pages(spark, base_dir), key_col="url", key_label=URL_LABEL)


TOP_PAGES_REPORT_SQL = f"""
SELECT window_end,
  '=======================' || chr(10) || '窗口结束时间'
  || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('No ' || rank || ': URL = ' || url || ' 热门度 = ' || cnt || chr(10), '' ORDER BY rank)
  || '======================' || chr(10) || chr(10) AS report
FROM ({TOP_PAGES_SQL}) GROUP BY window_end
"""
