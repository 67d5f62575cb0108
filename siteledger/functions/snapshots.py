"""Column functions for snapshot names, baseline times and site labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published calculation ledgers are named ``calc_ledger_`` followed by the
# publish time as 14 digits ``yyyyMMddHHmmss``.
LEDGER_PREFIX = "calc_ledger_"
NAME_TIME_FORMAT = "yyyyMMddHHmmss"

# The daily comparison is anchored at 08:40 on the day before the newest
# snapshot.
BASELINE_HOUR = 8
BASELINE_MINUTE = 40


def name_time(name: Column, prefix: str = LEDGER_PREFIX) -> Column:
    """The time in a snapshot name, as timestamp_ntz; NULL when invalid.

    The 14 characters after ``prefix`` must be digits forming a real date and
    time (a 31st of November is invalid).
    """
    digits = F.substring(name, len(prefix) + 1, 14)
    valid = F.startswith(name, F.lit(prefix)) & digits.rlike(r"^\d{14}$") & (
        F.length(name) == len(prefix) + 14)

    def part(start: int, length: int) -> Column:
        return F.substring(digits, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2),
                                  part(9, 2), part(11, 2), part(13, 2))
    # A second of 60 would otherwise roll over into the next minute.
    return F.when(valid & (part(13, 2) < 60), ts)


def format_name(ts: Column, prefix: str = LEDGER_PREFIX) -> Column:
    """Snapshot name for a publish time; NULL when the time is NULL."""
    return F.concat(F.lit(prefix), F.date_format(ts, NAME_TIME_FORMAT))


def baseline_target(ts: Column, hour: int = BASELINE_HOUR, minute: int = BASELINE_MINUTE) -> Column:
    """``hour:minute`` on the calendar day before ``ts``."""
    day_before = F.date_sub(F.to_date(ts), 1)
    return F.make_timestamp_ntz(F.year(day_before), F.month(day_before), F.dayofmonth(day_before),
                                F.lit(hour), F.lit(minute), F.lit(0))


def table_label(site_id: Column, site_name: Column, prefix: str = LEDGER_PREFIX) -> Column:
    """Per-site table label ``<prefix><site_id>_<site_name>``."""
    return F.concat(F.lit(prefix), site_id.cast("string"), F.lit("_"), site_name)


def site_from_label(label: Column) -> Column:
    """The site name recovered from a table label: the text after the last ``_``."""
    return F.substring_index(label, "_", -1)


def sheet_label(site_id: Column, site_name: Column, width: int = 31) -> Column:
    """``<site_id>_<site_name>`` cut to ``width`` characters (a sheet-name limit)."""
    return F.substring(F.concat_ws("_", site_id.cast("string"), site_name), 1, width)


def record_source(site_id: Column, site_name: Column) -> Column:
    """The ``<site_id>_<site_name>`` tag a consolidated ledger row carries."""
    return F.concat(site_id.cast("string"), F.lit("_"), site_name)
