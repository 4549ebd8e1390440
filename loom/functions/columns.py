"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation with no Python call per row. Parsing is
ANSI-safe: text that does not parse gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clock text as delivered by the flight feed: 1-2 digit hour, then minutes and
# seconds. Hours past 23 mean "after midnight" and are kept as they are.
CLOCK_PATTERN = r"^(\d{1,2}):(\d{2}):(\d{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_seconds(c: str | Column) -> Column:
    """Seconds since midnight of ``H:mm:ss`` / ``HH:mm:ss`` text; NULL when it does not match.

    ``24:10:00`` gives 87000, so a time after midnight sorts after ``23:50:00``.
    """
    c = _col(c)
    parts = F.split(c, ":")
    seconds = parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int")
    return F.when(c.rlike(CLOCK_PATTERN), seconds).cast("int")


def departure_seconds(c: str | Column, accept_timestamps: bool = False) -> Column:
    """Clock text as seconds since midnight; with ``accept_timestamps``, full
    ``yyyy-MM-dd HH:mm:ss`` text gives seconds since the epoch instead.

    Clock-only times carry no date, so a departure scheduled at 23:50 and leaving at
    00:10 looks early; feeds that deliver both times as full timestamps get true
    differences across midnight with ``accept_timestamps=True``.
    """
    clock = clock_seconds(c).cast("long")
    if not accept_timestamps:
        return clock
    stamp = F.unix_seconds(F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd HH:mm:ss")))
    return F.coalesce(clock, stamp)


def delay_minutes(scheduled_s: str | Column, actual_s: str | Column,
                  wrap_hour: bool = False) -> Column:
    """Whole minutes from scheduled to actual departure, or NULL when not a delay.

    Default: the difference in seconds truncated to minutes, kept when at least one
    minute. ``wrap_hour=True`` keeps only positive differences, takes the real
    number of minutes modulo 60 and truncates it, so 75 minutes count as 15 and
    exactly 60 minutes give 0 (and drop).
    """
    diff = _col(actual_s) - _col(scheduled_s)
    if wrap_hour:
        minutes = F.when(diff > 0, ((diff / F.lit(60.0)) % F.lit(60.0)).cast("long"))
    else:
        minutes = (diff / F.lit(60.0)).cast("long")
    return F.when(minutes >= 1, minutes)


def model_family(model: str | Column, prefix: str) -> Column:
    """Model family: non-digit runs become one space, trimmed, first 3 characters, prefixed.

    ``T210-N`` gives ``prefix + '210'``; fewer than 3 remaining characters (or a null
    model) give NULL so the row can be left out.
    """
    digits = F.trim(F.regexp_replace(_col(model), r"[^0-9]+", " "))
    return F.when(F.length(digits) >= 3, F.concat(F.lit(prefix), F.substring(digits, 1, 3)))


def composite_key(*parts: str | Column, sep: str = "_") -> Column:
    """``a + sep + b + ...``; NULL when any part is NULL (``concat_ws`` would hide it)."""
    cols = [_col(p) for p in parts]
    out = []
    for i, c in enumerate(cols):
        if i:
            out.append(F.lit(sep))
        out.append(c)
    return F.concat(*out)


def numeric_text(c: str | Column) -> Column:
    """Trimmed text read as a double; anything that is not a number becomes NULL."""
    return F.trim(_col(c).cast("string")).try_cast("double")


def period_month(c: str | Column) -> Column:
    """Planning-period text such as ``2010M1`` or ``2011M12`` to the first of that month.

    Month 1-12 with or without a leading zero; any other text gives NULL.
    """
    c = _col(c)
    pattern = r"^(\d{4})M(\d{1,2})\z"
    year = F.regexp_extract(c, pattern, 1).cast("int")
    month = F.regexp_extract(c, pattern, 2).cast("int")
    ok = c.rlike(pattern) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def flexible_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` or ``YYYY/MM/DD`` text to a date; NULL otherwise."""
    c = _col(c)
    return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"),
                      F.try_to_date(c, "yyyy/MM/dd"))


def seeded_unit_hash(seed: int | str, c: str | Column) -> Column:
    """A number in [0, 1) from the md5 of ``'<seed>:<value>'``.

    The first 8 hex digits of the digest, read as an unsigned integer, over 2^32.
    It depends only on the value, never on partitioning, so samples and splits are
    the same on any cluster layout.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(c).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def label_from(prob: str | Column, threshold: float = 0.5, inclusive: bool = True) -> Column:
    """0/1 class from a probability: ``>= threshold`` (or ``>`` when not inclusive)."""
    p = _col(prob)
    return (p >= threshold if inclusive else p > threshold).cast("int")
