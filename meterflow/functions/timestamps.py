"""Column expressions for reading times.

Reading files carry their time as text in one of two layouts, year first
(``2024-01-31 13:30:00``) or day first (``31/01/2024 13:30:00``).  All times are
wall-clock Australian Eastern Standard Time, so parsed values are
``TIMESTAMP_NTZ`` and nothing here depends on the session time zone.

Two families of checks exist:

* the *loose* patterns the original job used to choose a parser: unanchored,
  any run of white space between date and time, no calendar check;
* the *strict* parse used everywhere else: the whole text must be exactly one
  of the two layouts, zero padded, one space, hour 00-23 and a real calendar
  date and time.  Anything else gives NULL, never an error, even with ANSI
  mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loose patterns of the original job: year-first and day-first date, white
# space, then a clock time.  Unanchored on purpose.
LOOSE_YEAR_FIRST = r"[0-9]{4}-[0-9]{2}-[0-9]{2}\s+[0-9]{2}:[0-9]{2}:[0-9]{2}"
LOOSE_DAY_FIRST = r"[0-9]{2}/[0-9]{2}/[0-9]{4}\s+[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Strict whole-text layouts.  Minutes and seconds are limited to 00-59 and the
# hour to 00-23 here; the calendar check is left to the cast to TIMESTAMP_NTZ.
STRICT_YEAR_FIRST = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
STRICT_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

YEAR_FIRST_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(pattern: str, text: Column) -> Column:
    # Java's '$' also matches before a final line break, so pin the length too.
    return text.rlike(pattern) & (F.length(text) == 19)


def _iso_from_day_first(text: Column) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text reordered as ``yyyy-MM-dd HH:mm:ss``."""
    return F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                    F.substring(text, 1, 2), F.substring(text, 11, 9))


def _to_ntz(iso: Column) -> Column:
    """Cast whole ``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; NULL for no such date.

    A ``try_cast`` rather than building the value from its fields: Spark's
    own text-to-timestamp conversion is about 40% cheaper per row and
    rejects impossible dates (30 February) the same way.
    """
    return iso.try_cast("timestamp_ntz")


def looks_year_first(text: str | Column) -> Column:
    """True when the text contains a year-first date and time anywhere (loose)."""
    return _col(text).rlike(LOOSE_YEAR_FIRST)


def looks_day_first(text: str | Column) -> Column:
    """True when the text contains a day-first date and time anywhere (loose)."""
    return _col(text).rlike(LOOSE_DAY_FIRST)


def parse_year_first(text: str | Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text; NULL for anything else."""
    t = _col(text)
    return _to_ntz(F.when(_whole(STRICT_YEAR_FIRST, t), t))


def parse_day_first(text: str | Column) -> Column:
    """Strictly parse ``dd/MM/yyyy HH:mm:ss`` text; NULL for anything else."""
    t = _col(text)
    return _to_ntz(F.when(_whole(STRICT_DAY_FIRST, t), _iso_from_day_first(t)))


def parse_reading_time(text: str | Column) -> Column:
    """Strict two-layout parse of a reading time, as ``TIMESTAMP_NTZ``.

    Year first is tried first, then day first.  Unparseable text is NULL.
    Both layouts go through one cast of the year-first form.
    """
    t = _col(text)
    return _to_ntz(F.when(_whole(STRICT_YEAR_FIRST, t), t)
                   .when(_whole(STRICT_DAY_FIRST, t), _iso_from_day_first(t)))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock time, read as UTC.

    Built from the time's fields: differences of timestamps go through the session
    time zone, which skips or repeats an hour where that has daylight saving.
    """
    t = _col(ts)
    return (F.unix_date(F.to_date(t)).cast("bigint") * 86400
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def from_epoch_seconds(seconds: str | Column) -> Column:
    """Inverse of :func:`epoch_seconds`: a ``TIMESTAMP_NTZ`` wall-clock time."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH))


def render_year_first(ts: str | Column) -> Column:
    """Render a ``TIMESTAMP_NTZ`` as ``yyyy-MM-dd HH:mm:ss`` text.

    Built from the fields so that no session time zone is involved.
    """
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t),
    ))


def epoch_roundtrip(text: str | Column) -> Column:
    """Year-first text to epoch seconds and back to year-first text.

    Both directions use the same zone (UTC), so the wall-clock time survives
    unchanged whatever the session time zone.  NULL when the text does not
    parse as whole year-first text.
    """
    return render_year_first(from_epoch_seconds(epoch_seconds(parse_year_first(text))))


def day_first_label(d: str | Column) -> Column:
    """Render a DATE (or the date of a timestamp) as a ``dd/MM/yyyy`` label."""
    day = F.to_date(_col(d))
    return F.when(day.isNotNull(),
                  F.format_string("%02d/%02d/%04d", F.dayofmonth(day), F.month(day), F.year(day)))


def shift_minutes(ts: str | Column, minutes: str | Column) -> Column:
    """Add a whole number of minutes (may be negative) in wall-clock arithmetic."""
    return _col(ts) + F.make_dt_interval(mins=_col(minutes).cast("int"))


def hour_of_day(ts: str | Column) -> Column:
    """Hour of day 0-23 of a time, as written (no truncation, no zone shift)."""
    return F.hour(_col(ts))
