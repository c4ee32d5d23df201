"""Scalar column expressions used to clean and derive values.

Every function returns a native Spark ``Column`` so the work stays inside
whole-stage code generation; none of them is a Python UDF.  Parsing functions
return NULL on bad input instead of failing, which matters because ANSI mode
is on by default and a single malformed value must not stop a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally with an exponent; rejects Spark-only
# suffixes such as ``1.5d`` that a bare cast would accept.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Year-first 24-hour text, e.g. ``2024-03-01 18:30:00``.
ISO_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"

# Day-first 12-hour text with a dotted or plain meridiem, e.g. ``01/03/2024, 06:30:00 p.m.``.
DAYFIRST_TIME_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}), ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) "
    r"([aApP])\.?[mM]\.?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Strip outer spaces (tabs stay)."""
    return F.trim(_col(c))


def blank_to_null(c) -> Column:
    """Trimmed text, with the empty string as NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def null_if_text(c, *tokens: str) -> Column:
    """Trimmed text with each of ``tokens`` (e.g. ``''`` or ``not_found``) as NULL."""
    out = F.trim(_col(c))
    for token in tokens:
        out = F.nullif(out, F.lit(token))
    return out


def upper_code(c) -> Column:
    """Trimmed upper-case code, such as a country code."""
    return F.upper(F.trim(_col(c)))


def lower_enum(c) -> Column:
    """Trimmed lower-case enumeration value, such as a status."""
    return F.lower(F.trim(_col(c)))


def try_integer(c) -> Column:
    """Text to a 64-bit integer or NULL.

    Goes through ``decimal(38,0)`` so ``'12.5'`` rounds half away from zero to
    13 and ``'1e3'`` gives 1000; values beyond 64 bits become NULL.
    """
    return F.trim(_col(c)).try_cast("decimal(38,0)").try_cast("long")


def try_double(c) -> Column:
    """Text to a double or NULL; only plain decimal numbers are accepted."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def null_if_number(c: Column, sentinel) -> Column:
    """A parsed number with the missing-value sentinel (``-1``, ``-99999``) as NULL."""
    return F.nullif(c, F.lit(sentinel))


def flag_equals(c, value: int = 1) -> Column:
    """True only when the parsed number equals ``value``; never NULL."""
    return try_integer(c).eqNullSafe(F.lit(value))


def rescale(c, divisor: float) -> Column:
    """Fixed-point text divided by ``divisor`` (coordinates stored times 1e8)."""
    return try_double(c) / F.lit(float(divisor))


def duration_minutes(c, divisor: int = 60) -> Column:
    """Duration text divided by ``divisor``, rounded half up, then ``-1`` as NULL.

    Decimal arithmetic keeps ``90 / 60`` at exactly 1.5 so it rounds to 2.
    """
    whole = F.trim(_col(c)).try_cast("decimal(38,0)")
    minutes = F.round(F.try_divide(whole, F.lit(divisor).cast("decimal(38,0)")), 0)
    return F.nullif(minutes.try_cast("long"), F.lit(-1))


def _timestamp_from_match(text: Column, pattern: str, groups: tuple[int, ...], hour: Column | None = None) -> Column:
    y, mo, d, h, mi, s = (F.regexp_extract(text, pattern, g) for g in groups)
    hour_col = h.cast("int") if hour is None else hour
    ts = F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"), hour_col, mi.cast("int"), s.cast("decimal(16,6)")
    )
    return F.when(text.rlike(pattern), ts)


def iso_timestamp(c) -> Column:
    """Year-first 24-hour text (``yyyy-M-d H:m:s``) to a zone-free timestamp or NULL.

    Built from the text's fields, so no session time zone or daylight-saving
    gap can move the wall-clock value; impossible dates give NULL.
    """
    text = F.trim(_col(c))
    return _timestamp_from_match(text, ISO_TIME_PATTERN, (1, 2, 3, 4, 5, 6))


def dayfirst_timestamp(c) -> Column:
    """Day-first 12-hour text (``dd/MM/yyyy, hh:mm:ss a.m.``) to a zone-free timestamp or NULL.

    ``a.m.`` and ``p.m.`` are read as a real meridiem: 12 a.m. is midnight and
    12 p.m. is noon; hours outside 1-12 give NULL.
    """
    text = F.trim(_col(c))
    p = DAYFIRST_TIME_PATTERN
    h12 = F.regexp_extract(text, p, 4).cast("int")
    pm = F.lower(F.regexp_extract(text, p, 7)) == F.lit("p")
    hour24 = F.when((h12 < 1) | (h12 > 12), F.lit(None).cast("int")).otherwise((h12 % 12) + F.when(pm, 12).otherwise(0))
    day, month, year = (F.regexp_extract(text, p, g) for g in (1, 2, 3))
    ts = F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), hour24,
        F.regexp_extract(text, p, 5).cast("int"), F.regexp_extract(text, p, 6).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(p), ts)


def fill_rate(yes: Column, limit: Column) -> Column:
    """``yes / limit * 100`` rounded half up to one decimal; NULL if either is NULL or the limit is 0.

    Computed in decimals so 23 of 80 gives 28.8, as a person would round it.
    """
    ratio = F.try_divide(yes.cast("decimal(20,0)"), F.nullif(limit, F.lit(0)).cast("decimal(20,0)"))
    return F.round(ratio * F.lit(100), 1).cast("double")


def month_start(c: Column) -> Column:
    """First instant of the month, zone-free."""
    return F.trunc(c.cast("date"), "month").cast("timestamp_ntz")


def week_start(c: Column) -> Column:
    """First instant of the week (Monday), zone-free."""
    return F.trunc(c.cast("date"), "week").cast("timestamp_ntz")


def day_name(c: Column) -> Column:
    """Three-letter weekday name, e.g. ``Sun``."""
    return F.dayname(c)


def days_since(c: Column, as_of) -> Column:
    """Calendar days from ``c``'s date to ``as_of`` (a date text or a date column)."""
    ref = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of.cast("date")
    return F.datediff(ref, c.cast("date")).cast("long")


# Upper bounds in days for each recency segment, in order; anything later or unknown is ``churned``.
RECENCY_SEGMENTS = (("active", 30), ("at_risk", 90), ("dormant", 365))


def recency_segment(days: Column, bounds=RECENCY_SEGMENTS, otherwise: str = "churned") -> Column:
    """Classify a day count: up to 30 ``active`` (negative too), 90 ``at_risk``, 365 ``dormant``, else ``churned``."""
    out = None
    for label, limit in bounds:
        cond = days <= F.lit(limit)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(otherwise))


def canonical_text(c: Column, data_type) -> Column:
    """Text of a value that any SQL engine can reproduce: doubles with nine decimals,
    timestamps with microseconds, booleans as ``true``/``false``."""
    from pyspark.sql import types as T

    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(c.isNotNull(), F.format_string("%.9f", c))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def row_fingerprint(*cols: Column, sep: str = "|", types=None) -> Column:
    """SHA-256 hex of the columns' text joined by ``sep``, NULL as empty text.

    With ``types`` (one Spark type per column) values use ``canonical_text``.
    """
    texts = [canonical_text(c, t) for c, t in zip(cols, types)] if types else [c.cast("string") for c in cols]
    return F.sha2(F.concat_ws(sep, *[F.coalesce(t, F.lit("")) for t in texts]), 256)


def sorted_distinct_list(c, sep: str = ", ") -> Column:
    """Aggregate: distinct non-NULL values, ascending, joined by ``sep``; empty text if none."""
    return F.array_join(F.array_sort(F.collect_set(_col(c))), sep)
