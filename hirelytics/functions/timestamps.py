"""ISO-8601 instants and UTC calendar parts, as native column expressions.

A plain cast is wrong in both directions (it refuses basic, week and
ordinal forms and accepts zone names and bare times), so the text is gated
by a grammar and the instant is built from its parts in microseconds since
the epoch.  Nothing here reads the session time zone.

Accepted text: a date ``YYYY``, ``YYYY-MM``, ``YYYY-MM-DD``, ``YYYYMMDD``,
ISO week ``YYYY-Www[-D]`` / ``YYYYWww[D]`` or ordinal ``YYYY-DDD`` /
``YYYYDDD``; then optionally any one separator character and a time
``hh``, ``hh:mm``, ``hhmm``, ``hh:mm:ss`` or ``hhmmss`` with an optional
fraction after ``.`` or ``,`` (cut to microseconds); then optionally ``Z``,
``z``, ``±hh``, ``±hhmm`` or ``±hh:mm`` up to 18:00.  No zone means UTC;
``24:00`` is the next midnight.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelytics.specs import SENTINEL

# Groups: 1 year, 2 month (extended), 3 day (extended), 4 month (basic),
# 5 day (basic), 6 week (extended), 7 week day (extended), 8 week (basic),
# 9 week day (basic), 10 ordinal (extended), 11 ordinal (basic),
# 12 month alone, 13 hour, 14 minute (extended), 15 second (extended),
# 16 minute (basic), 17 second (basic), 18 fraction, 19 zone sign,
# 20 zone hours, 21 zone minutes, 22 Z.
# The date alternatives sit in an atomic group, tried longest first, so a
# date is never re-read as a shorter date followed by a time.
ISO_PATTERN = (
    r"^(\d{4})(?>-(\d{2})-(\d{2})|(\d{2})(\d{2})|-W(\d{2})(?:-(\d))?|W(\d{2})(\d)?"
    r"|-(\d{3})|(\d{3})|-(\d{2}))?"
    r"(?:[\s\S](\d{2})(?::(\d{2})(?::(\d{2}))?|(\d{2})(\d{2})?)?(?:[.,](\d+))?"
    r"(?:([+-])(\d{2})(?::?(\d{2}))?|([Zz]))?)?\z"
)

# The usual form, which a cast reads as the grammar does: a full date and time with a zone.
PLAIN_PATTERN = (r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
                 r"(?:\.[0-9]{1,6})?(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])\z")

_MICROS_PER_SECOND = 1_000_000
_MAX_OFFSET_SECONDS = 18 * 3600


_GROUPS = 22
_SEP = "\u0001"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def iso_instant(text: Column) -> Column:
    """The UTC instant of ISO-8601 text, or null when the text is invalid.

    Texts in the usual form are cast.  All others are read by the full grammar, whose
    steps are evaluated for such texts alone; as columns of their own, these steps would
    cost every row far more than the cast does."""
    return (F.when(F.coalesce(text.rlike(PLAIN_PATTERN), F.lit(False)), text.try_cast("timestamp_ltz"))
            .when(text.rlike(ISO_PATTERN), _once(_groups_of(text), _instant_of_groups)))


def with_iso_instant(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out``: ``iso_instant`` of column ``text``."""
    return df.withColumn(out, iso_instant(F.col(text)))


def _groups_of(text: Column) -> Column:
    """The groups of ISO_PATTERN, '' for those that did not take part.  The text is
    rewritten to its groups joined by a control character and split, which takes one
    match instead of one for each group."""
    joined = F.regexp_replace(text, ISO_PATTERN, _SEP.join(f"${i}" for i in range(1, _GROUPS + 1)))
    return F.split(joined, _SEP, -1)


def _instant_of_groups(groups: Column) -> Column:
    def group(i: int) -> Column:
        return F.get(groups, F.lit(i - 1))

    def num(i: int) -> Column:
        return F.nullif(group(i), F.lit("")).try_cast("int")

    fraction = group(18)
    numbers = F.struct(
        num(1).alias("year"),
        F.coalesce(num(2), num(4), num(12)).alias("month"),
        F.coalesce(num(3), num(5)).alias("day"),
        F.coalesce(num(6), num(8)).alias("week"),
        F.coalesce(num(7), num(9), F.lit(1)).alias("wday"),
        F.coalesce(num(10), num(11)).alias("ordinal"),
        F.coalesce(num(13), F.lit(0)).alias("hour"),
        F.coalesce(num(14), num(16), F.lit(0)).alias("minute"),
        F.coalesce(num(15), num(17), F.lit(0)).alias("second"),
        # A fraction belongs to the seconds.
        ((fraction == "") | (group(15) != "") | (group(17) != "")).alias("shape_ok"),
        F.when(fraction == "", F.lit(0)).otherwise(
            F.rpad(F.substring(fraction, 1, 6), 6, "0").try_cast("int")).alias("micros"),
        F.when(group(19) == "-", F.lit(-1)).otherwise(F.lit(1)).alias("sign"),
        F.coalesce(num(20), F.lit(0)).alias("off_h"),
        F.coalesce(num(21), F.lit(0)).alias("off_m"))
    return _once(numbers, lambda n: _once(_date_of_numbers(n), lambda date: _instant_at(date, n)))


def _date_of_numbers(n: Column) -> Column:
    year, month, day = n["year"], n["month"], n["day"]
    week, wday, ordinal = n["week"], n["wday"], n["ordinal"]
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    leap = F.dayofyear(F.make_date(year, F.lit(12), F.lit(31))) == 366
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    week1_monday = F.date_sub(jan4, F.weekday(jan4))
    # Each branch builds a date only once its parts are known to be in range,
    # since make_date raises on bad parts under ANSI mode.
    return (
        F.when(~(year >= 1), F.lit(None).cast("date"))
        .when(week.isNotNull(),
              F.when(week.between(1, 53) & wday.between(1, 7),
                     F.date_add(week1_monday, (week - 1) * 7 + (wday - 1))))
        .when(ordinal.isNotNull(),
              F.when(ordinal.between(1, F.when(leap, 366).otherwise(365)),
                     F.date_add(jan1, ordinal - 1)))
        .when(month.isNull(), jan1)
        .when(~month.between(1, 12), F.lit(None).cast("date"))
        .when(day.isNull(), F.make_date(year, month, F.lit(1)))
        .when(day.between(1, last_day), F.make_date(year, month, day))
    )


def _instant_at(date: Column, n: Column) -> Column:
    hour, minute, second, micros = n["hour"], n["minute"], n["second"], n["micros"]
    off_h, off_m = n["off_h"], n["off_m"]
    time_ok = (
        (hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59))
        | ((hour == 24) & (minute == 0) & (second == 0) & (micros == 0))
    )
    zone_ok = off_m.between(0, 59) & (off_h * 3600 + off_m * 60 <= _MAX_OFFSET_SECONDS)
    offset_seconds = n["sign"] * (off_h * 3600 + off_m * 60)
    epoch_micros = (
        (F.unix_date(date).cast("bigint") * 86400
         + hour.cast("bigint") * 3600 + minute * 60 + second - offset_seconds)
        * _MICROS_PER_SECOND + micros
    )
    return F.when(date.isNotNull() & time_ok & n["shape_ok"] & zone_ok, F.timestamp_micros(epoch_micros))


def sentinel() -> Column:
    """The missing-date sentinel instant as a literal."""
    return F.lit(SENTINEL)


def utc_instant(year: int, month: int = 1, day: int = 1) -> Column:
    """A literal instant at midnight UTC, independent of the session zone."""
    return F.lit(datetime(year, month, day, tzinfo=timezone.utc))


def utc_wall_clock(ts: Column) -> Column:
    # The instant's UTC wall-clock time as a zone-less timestamp, so that
    # calendar parts do not follow the session time zone.
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_utc_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with six fraction digits."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall_clock(ts))


def utc_quarter(ts: Column) -> Column:
    return F.quarter(utc_wall_clock(ts))


def in_utc_year(ts: Column, year: int) -> Column:
    """A range test on UTC bounds, which Parquet scans can push down."""
    return (ts >= utc_instant(year)) & (ts < utc_instant(year + 1))


def utc_quarter_in_year(ts: Column, year: int) -> Column:
    """Quarter of an instant already known to be in ``year``, from literal
    UTC bounds: cheaper than calendar extraction and zone-independent."""
    return (F.lit(1)
            + (ts >= utc_instant(year, 4)).cast("int")
            + (ts >= utc_instant(year, 7)).cast("int")
            + (ts >= utc_instant(year, 10)).cast("int"))
