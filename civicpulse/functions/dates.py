"""Date and time columns, all independent of the session time zone.

Day keys are derived from the text as written or from epoch arithmetic, never
through a local-time conversion, so a job gives the same days on any cluster.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Italian month abbreviations used by the registry's dd-MMM-yy dates, January to December.
ITALIAN_MONTHS = ["GEN", "FEB", "MAR", "APR", "MAG", "GIU", "LUG", "AGO", "SET", "OTT", "NOV", "DIC"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_text(c: Column | str) -> Column:
    """The date in the first ten characters (``yyyy-MM-dd``); null when invalid."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def date_lit(value: str | _dt.date) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a date."""
    return F.lit(_dt.date.fromisoformat(value) if isinstance(value, str) else value)


def instant_lit(value: str) -> Column:
    """An ISO-8601 instant with a zone (``...Z`` or ``+hh:mm``) as a timestamp literal."""
    parsed = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return F.lit(parsed.astimezone(_dt.timezone.utc))


def epoch_day(seconds: Column) -> Column:
    """UTC day of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def epoch_text_day(c: Column | str) -> Column:
    """UTC day of ``seconds[.fraction]`` text, using the whole seconds only."""
    whole = F.substring_index(_col(c), ".", 1)
    return F.when(whole.rlike(r"^-?\d+$"), epoch_day(whole.try_cast("bigint")))


def day_start_instant(day: Column) -> Column:
    """The UTC midnight that starts ``day``, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def instant_day(ts: Column) -> Column:
    """UTC day of a timestamp."""
    return epoch_day(F.unix_seconds(ts))


def parse_instant(c: Column | str) -> Column:
    """ISO text with ``Z`` or an offset to an instant; null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def week_monday(year: Column, week: Column) -> Column:
    """Monday starting week ``week`` of ``year`` in Monday-based numbering.

    Week 1 begins on the year's first Monday and week w on the Monday
    7(w-1) days later; week 0 begins on the Monday on or before 1 January.
    This is not ISO numbering: 2019 week 1 is 2019-01-07.
    """
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    first_monday = F.next_day(F.date_sub(jan1, 1), "Mon")
    return F.when(week == 0, F.date_sub(jan1, F.weekday(jan1))).otherwise(
        F.date_add(first_monday, (week - 1) * 7)
    )


def is_week_label(c: Column | str) -> Column:
    """True for ``yyyy_ww`` text with a week from 00 to 53."""
    c = _col(c)
    return F.coalesce(
        c.rlike(r"^\d{4}_\d{2}$") & (F.substring(c, 6, 2).try_cast("int") <= 53), F.lit(False)
    )


def week_label_monday(c: Column | str) -> Column:
    """Monday of a ``yyyy_ww`` week label; null when the label is malformed."""
    c = _col(c)
    return F.when(
        is_week_label(c),
        week_monday(F.substring(c, 1, 4).try_cast("int"), F.substring(c, 6, 2).try_cast("int")),
    )


def is_dmy(c: Column | str) -> Column:
    """True for day/month/year text with one- or two-digit day and month and a four-digit year."""
    return _col(c).rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")


def parse_dmy(c: Column | str) -> Column:
    """``d/M/yyyy`` with one- or two-digit day and month; null when invalid."""
    c = _col(c)
    return F.when(is_dmy(c), F.try_to_date(c, "d/M/yyyy"))


def parse_italian_date(c: Column | str) -> Column:
    """``dd/MM/yyyy`` (one-digit day or month allowed), else ``dd-MMM-yy`` with
    Italian month abbreviations and the year read as 20yy; null otherwise."""
    c = _col(c)
    parts = F.split(c, "-")
    month = F.array_position(F.array(*[F.lit(m) for m in ITALIAN_MONTHS]), F.get(parts, 1))
    iso = F.concat_ws(
        "-",
        (F.lit(2000) + F.get(parts, 2).try_cast("int")).cast("string"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(F.get(parts, 0), 2, "0"),
    )
    italian = F.when(
        c.rlike(r"^\d{1,2}-[A-Z]{3}-\d{2}$") & (month > 0), F.try_to_date(iso, "yyyy-MM-dd")
    )
    return F.coalesce(parse_dmy(c), italian)


def overdue_with_grace(d: Column, as_of: Column) -> Column:
    """A date is overdue once the Tuesday after its week (Monday + 8 days) is before ``as_of``."""
    return F.date_add(F.trunc(d, "week"), 8) < as_of


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")
