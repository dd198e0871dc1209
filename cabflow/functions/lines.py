"""Trip lines: parsing with per-line reject reasons, and encoding back to text.

A line is headerless and comma-separated without quoting. The parse mirrors a
Java ``String.split(",")``: trailing empty fields are discarded, fields past
the seventeenth are ignored. Numbers may carry surrounding white space; the
two times must be exactly ``yyyy-MM-dd HH:mm:ss`` (a real UTC date and time
after the epoch); text fields are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a trip line, in file order.
TRIP_FIELDS = [
    "medallion", "hack_license", "pickup_datetime", "dropoff_datetime", "trip_time_in_secs",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "payment_type", "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount",
]
TEXT_FIELDS = {"medallion", "hack_license", "payment_type"}
TIME_FIELDS = {"pickup_datetime", "dropoff_datetime"}
INT_FIELDS = {"trip_time_in_secs"}
MIN_LINE_CHARS = 5  # lines of 4 characters or fewer are dropped as junk
LINE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_WS = "[ \\t\\r\\n]*"
_TEXT = "[^,]*"
_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_INT = f"{_WS}[+-]?[0-9]+{_WS}"
_NUM = (f"{_WS}(?:[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
        f"|NaN|Infinity|-Infinity){_WS}")
_FIELD_RE = {"text": _TEXT, "time": _TIME, "int": _INT, "num": _NUM}


def field_kind(name: str) -> str:
    if name in TEXT_FIELDS:
        return "text"
    if name in TIME_FIELDS:
        return "time"
    if name in INT_FIELDS:
        return "int"
    return "num"


# The shape of a whole valid line: 17 typed fields, then anything after a comma.
LINE_RE = "^" + ",".join(_FIELD_RE[field_kind(n)] for n in TRIP_FIELDS) + "(?:,[\\s\\S]*)?\\z"


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, "^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z", "")


def parse_timestamp(text: Column) -> Column:
    """Strict UTC parse of ``yyyy-MM-dd HH:mm:ss``; NULL when malformed,
    impossible (30 February, hour 24) or not after 1970-01-01 00:00:00."""
    ts = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(LINE_TIME_FORMAT + "X"))
    return F.when(text.rlike("^" + _TIME + "\\z") & (F.unix_micros(ts) > 0), ts)


def format_timestamp(ts: Column) -> Column:
    """Instant as ``yyyy-MM-dd HH:mm:ss`` text (session zone UTC), whole seconds."""
    return F.date_format(ts, LINE_TIME_FORMAT)


def split_fields(line: Column) -> Column:
    """Comma split (no quoting); only the first 17 fields are read."""
    return F.split(line, ",", -1)


def has_line_shape(line: Column) -> Column:
    """One regular expression checks the shape of every field at once."""
    return line.rlike(LINE_RE)


def typed_value(name: str, raw: Column) -> Column:
    """Typed value of a raw field that has the right shape."""
    kind = field_kind(name)
    if kind == "text":
        return raw
    if kind == "time":
        return parse_timestamp(raw)
    return _strip_ws(raw).try_cast("int" if kind == "int" else "double")


def typed_fields(fields: Column) -> dict[str, Column]:
    """Typed trip columns from a split field array."""
    return {name: typed_value(name, F.get(fields, i)) for i, name in enumerate(TRIP_FIELDS)}


def values_ok() -> Column:
    """Checks a shape test cannot make: real dates after the epoch, int range."""
    return (F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
            & F.col("trip_time_in_secs").isNotNull())


def reject_reason(fields: Column) -> Column:
    """Reason a line is rejected, naming the first failed check in field order.
    Meant for the quarantine path only; accepted lines never evaluate it."""
    n_fields = F.size(F.split(F.regexp_replace(F.array_join(fields, ","), ",+\\z", ""), ",", -1))
    reason = F.when(n_fields < len(TRIP_FIELDS), F.lit(f"fewer than {len(TRIP_FIELDS)} fields"))
    for i, name in enumerate(TRIP_FIELDS):
        kind = field_kind(name)
        if kind == "text":
            continue
        raw = F.get(fields, i)
        bad = ~raw.rlike("^" + _FIELD_RE[kind] + "\\z") | typed_value(name, raw).isNull()
        reason = reason.when(bad, F.lit(f"bad {name}"))
    return reason.otherwise(F.lit("malformed line"))


def is_short(line: Column) -> Column:
    """Empty or junk line of 4 characters or fewer (code points, white space counts)."""
    return F.length(line) < MIN_LINE_CHARS


def message_key(medallion: Column) -> Column:
    """Message key: the first four characters of the medallion, or all of a shorter one."""
    return F.substring(medallion, 1, 4)


def encodable(times_after_epoch: bool = True) -> Column:
    """Trips that encode to a line that parses back: all 17 fields present,
    times after the epoch, and text fields free of commas and line breaks."""
    cond = F.lit(True)
    for name in TRIP_FIELDS:
        cond = cond & F.col(name).isNotNull()
    for name in TEXT_FIELDS:
        cond = cond & ~F.col(name).rlike("[,\\r\\n]")
    if times_after_epoch:
        for name in TIME_FIELDS:
            cond = cond & (F.unix_seconds(F.col(name)) > 0)
    return cond


def encode_line(time_overrides: dict[str, Column] | None = None) -> Column:
    """The 17 fields joined by commas; times as whole-second UTC text, numbers
    in Spark's round-trip text form."""
    parts = []
    for name in TRIP_FIELDS:
        c = (time_overrides or {}).get(name, F.col(name))
        if name in TIME_FIELDS:
            parts.append(format_timestamp(c))
        else:
            parts.append(c.cast("string"))
    return F.concat_ws(",", *parts)
