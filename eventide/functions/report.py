"""Printable per-window ranking reports, built with column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default labels of the report: the window-end caption, the key caption and the
# count ("popularity") caption, as the shop's console reports print them.
WINDOW_END_LABEL = "窗口结束时间"
KEY_LABEL = "商品ID"
COUNT_LABEL = "热门度"
# Opening rule (23 signs) and closing rule (22 signs) of a report block.
OPEN_RULE = "======================="
CLOSE_RULE = "======================"


def utc_millis_text(ms: Column) -> Column:
    """Epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss.S`` (fraction trimmed of trailing
    zeros, at least one digit), independent of the session time zone."""
    secs = F.floor(ms / 1000)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    sod = F.pmod(secs, F.lit(86400))
    hh = F.lpad((sod / 3600).cast("int").cast("string"), 2, "0")
    mi = F.lpad(F.pmod((sod / 60).cast("int"), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(sod, F.lit(60)).cast("string"), 2, "0")
    frac = F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0")
    frac = F.coalesce(F.nullif(F.regexp_replace(frac, "0+$", ""), F.lit("")), F.lit("0"))
    return F.concat(day.cast("string"), F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss,
                    F.lit("."), frac)


def window_report(
    ranked: DataFrame,
    key_col: str,
    rank_col: str = "rank",
    count_col: str = "cnt",
    window_label: str = WINDOW_END_LABEL,
    key_label: str = KEY_LABEL,
    count_label: str = COUNT_LABEL,
) -> DataFrame:
    """One ``(window_end, report)`` row per window of an already ranked, top-N table.

    The groups are the top-N rows of one window, so they are small by construction.
    """
    line = F.format_string(
        f"No %d: {key_label} = %s {count_label} = %d\n",
        F.col(rank_col),
        F.col(key_col).cast("string"),
        F.col(count_col),
    )
    per_window = ranked.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias(
            "_lines"
        )
    )
    body = F.array_join(F.transform("_lines", lambda x: x["l"]), "")
    report = F.concat(
        F.lit(OPEN_RULE + "\n" + window_label),
        utc_millis_text(F.col("window_end")),
        F.lit("\n"),
        body,
        F.lit(CLOSE_RULE + "\n\n"),
    )
    return per_window.select("window_end", report.alias("report"))


# Label of the page-view total line of an hourly report.
TOTAL_LABEL = "页面浏览量："
# Key caption of page-ranking reports.
URL_LABEL = "URL"


def total_report(
    totals: DataFrame,
    value_col: str,
    window_label: str = WINDOW_END_LABEL,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """One ``(window_end, report)`` row per window of a ``(window_end, value)`` table: the
    window end and the total, framed like the ranking reports."""
    report = F.concat(
        F.lit(OPEN_RULE + "\n" + window_label),
        utc_millis_text(F.col("window_end")),
        F.lit("\n" + total_label),
        F.col(value_col).cast("string"),
        F.lit("\n" + CLOSE_RULE + "\n\n"),
    )
    return totals.select("window_end", report.alias("report"))
