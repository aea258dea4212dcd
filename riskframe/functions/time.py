"""Event-time parsing.

Payment exports write the event time in several layouts.  The library reads
the *wall clock written in the text*: a zone suffix is accepted but ignored,
never applied, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, then T or a blank, then HH:MM:SS, an optional fraction and an
# optional Z or +hh:mm / -hh:mm suffix.
WALL_CLOCK_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):([0-5]\d)(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock(col) -> Column:
    """Parse event-time text to ``timestamp_ntz``; anything else gives null.

    Impossible dates (Feb 30, hour 24) and other layouts are null, not errors.
    Fractions are kept to the microsecond (further digits are cut).  One
    regular-expression match checks the layout; the fields then sit at fixed
    positions and are cut out with ``substring``.
    """
    c = _c(col)

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    digits = F.when(F.substring(c, 20, 1) == F.lit("."), F.regexp_extract(c, r"^.{19}\.(\d+)", 1)).otherwise(F.lit(""))
    micros = F.rpad(F.substring(digits, 1, 6), 6, "0")
    seconds = F.concat(F.substring(c, 18, 2), F.lit("."), micros).try_cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    return F.when(c.rlike(WALL_CLOCK_PATTERN), stamp)


def time_parts(ts) -> list[Column]:
    """Hour, day of month, month and year of a timestamp, as named columns."""
    t = _c(ts)
    return [
        F.hour(t).alias("transaction_hour"),
        F.dayofmonth(t).alias("transaction_day"),
        F.month(t).alias("transaction_month"),
        F.year(t).alias("transaction_year"),
    ]


def whole_days_between(earlier, later) -> Column:
    """Elapsed 24-hour periods from ``earlier`` to ``later``, floored.

    26 hours give 1 and -1 hour gives -1, unlike ``datediff`` (which counts
    midnights) or a truncating day difference.
    """
    micros = F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def wall_clock_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime`` (or its text).

    Built from text, so the wall clock is kept whatever the session or the
    Python process time zone (a ``datetime`` literal would pass through an
    instant and shift by the zone offset).
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
