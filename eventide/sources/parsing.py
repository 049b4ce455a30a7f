"""Parsers that turn raw feed lines into typed rows, with a rejects output.

Every parser is a set of column expressions (vectorised, inside whole-stage code
generation). A line either parses completely or is quarantined verbatim: the parser
returns ``(valid, rejects)`` and never fails a job on bad input. ``strict=True``
raises instead, for pipelines that must stop on the first bad line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain signed integer: optional sign, ASCII digits only, nothing else. Patterns end
# in \z, not $, because $ also matches before a final line break such as "\r".
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Plain decimal number: optional sign, digits, optional point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Log time written exactly as dd/MM/yyyy:HH:mm:ss.
LOG_TIME_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
# Epoch seconds up to which microseconds, with room for a window, fit into 64 bits.
LAST_SECOND = 9_000_000_000_000


def split_keep_empty(col: Column, sep: str) -> Column:
    """Split at every ``sep`` and keep all empty fields, trailing ones included."""
    return F.split(col, sep, -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` of a split line, or null when the line has fewer fields."""
    return F.get(parts, i)


def parse_integer(text: Column, type_name: str) -> Column:
    """``text`` as an integer of ``type_name`` ('bigint' or 'int'), null unless it is a
    plain signed integer within range. Spark's cast would trim spaces, so the shape is
    checked first."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def event_seconds(seconds: Column) -> Column:
    """Epoch seconds that are an event time: null beyond what a timestamp can hold.
    Such values come from broken clocks; their rows belong to no window."""
    return F.when(seconds.between(-LAST_SECOND, LAST_SECOND), seconds)


def has_event_time(seconds: Column) -> Column:
    """True where :func:`event_seconds` is not null, as a filter that reaches the Parquet scan."""
    return seconds.between(-LAST_SECOND, LAST_SECOND)


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_log_time(text: Column) -> Column:
    """A ``dd/MM/yyyy:HH:mm:ss`` wall-clock time read as UTC; null unless it is written
    exactly so and is a real calendar date-time. The session time zone plays no part."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(LOG_TIME_FORMAT + "X"))
    return F.when(text.rlike(LOG_TIME_TEXT), parsed)


def _validity(ok: Column, strict: bool, what: str) -> Column:
    """The validity flag of a parsed line; in strict mode an invalid line fails the job."""
    ok = F.coalesce(ok, F.lit(False))
    if strict:
        ok = F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(f"unparseable {what}")))
    return ok


def parse_behavior_lines(
    lines: DataFrame, line_col: str = "line", strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Comma-separated ``user_id,item_id,category_id,behavior,ts_s`` lines, by position.

    Fields 0, 1 and 4 must be plain signed integers within BIGINT range, field 2 within
    INT range; field 3 is kept as written, even empty; fields after 4 are ignored.
    Returns ``(rows, rejects)``: rows keep every other input column and add the five
    typed fields; rejects are the input rows unchanged.
    """
    parts = split_keep_empty(F.col(line_col), ",")
    typed = {
        "user_id": parse_integer(field(parts, 0), "bigint"),
        "item_id": parse_integer(field(parts, 1), "bigint"),
        "category_id": parse_integer(field(parts, 2), "int"),
        "behavior": field(parts, 3),
        "ts_s": parse_integer(field(parts, 4), "bigint"),
    }
    ok = (
        typed["user_id"].isNotNull()
        & typed["item_id"].isNotNull()
        & typed["category_id"].isNotNull()
        & typed["behavior"].isNotNull()
        & typed["ts_s"].isNotNull()
    )
    ok = _validity(ok, strict, "behaviour line")
    keep = [c for c in lines.columns if c != line_col]
    flagged = lines.withColumn("_ok", ok)
    rows = flagged.where("_ok").select(*keep, *[v.alias(k) for k, v in typed.items()])
    rejects = flagged.where(~F.col("_ok")).drop("_ok")
    return rows, rejects


def parse_access_log(
    lines: DataFrame, line_col: str = "line", strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Space-separated ``ip ident user dd/MM/yyyy:HH:mm:ss zone method url [more]``.

    Split at every single space, keeping empty fields. Valid when fields 0 to 6 exist,
    field 6 is not empty and field 3 is a real date-time; the zone field and anything
    after field 6 are ignored. Returns ``(rows, rejects)`` with rows of
    ``ip, user_id, ts, method, url`` (plus the other input columns).
    """
    parts = split_keep_empty(F.col(line_col), " ")
    typed = {
        "ip": field(parts, 0),
        "user_id": field(parts, 1),
        "ts": parse_log_time(field(parts, 3)),
        "method": field(parts, 5),
        "url": field(parts, 6),
    }
    ok = F.size(parts) >= 7
    ok = ok & (F.length(field(parts, 6)) > 0) & typed["ts"].isNotNull()
    ok = _validity(ok, strict, "access log line")
    keep = [c for c in lines.columns if c != line_col]
    flagged = lines.withColumn("_ok", ok)
    rows = flagged.where("_ok").select(*keep, *[v.alias(k) for k, v in typed.items()])
    rejects = flagged.where(~F.col("_ok")).drop("_ok")
    return rows, rejects


def decode_value(records: DataFrame) -> DataFrame:
    """Topic records with the message value decoded from UTF-8 bytes to text."""
    return records.withColumn("value", F.col("value").cast("string"))


def parse_sensor_messages(
    decoded: DataFrame, value_col: str = "value", strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Decoded ``id,ts_s,temp`` messages to readings with event time ``ts``.

    Valid when the value is not null, fields 0 to 2 exist, the id is not empty, field 1
    is a plain signed integer in BIGINT range and field 2 a plain decimal number. Ids
    keep their case. ``ts`` is null where :func:`event_seconds` finds no event time. Returns ``(rows, rejects)``; rows replace the value by
    ``id, ts_s, temp, ts``.
    """
    parts = split_keep_empty(F.col(value_col), ",")
    ts_s = parse_integer(field(parts, 1), "bigint")
    typed = {
        "id": field(parts, 0),
        "ts_s": ts_s,
        "temp": parse_decimal(field(parts, 2)),
        "ts": F.timestamp_seconds(event_seconds(ts_s)),
    }
    ok = (
        F.col(value_col).isNotNull()
        & (F.length(field(parts, 0)) > 0)
        & typed["ts_s"].isNotNull()
        & typed["temp"].isNotNull()
    )
    ok = _validity(ok, strict, "sensor message")
    keep = [c for c in decoded.columns if c != value_col]
    flagged = decoded.withColumn("_ok", ok)
    rows = flagged.where("_ok").select(*keep, *[v.alias(k) for k, v in typed.items()])
    rejects = flagged.where(~F.col("_ok")).drop("_ok")
    return rows, rejects
