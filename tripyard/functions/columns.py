"""Column expressions shared by the loaders, marts and reports.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_as_null(c: Column | str) -> Column:
    """A double column with NaN turned into NULL, so comparisons treat it as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def truncate_to_int(c: Column | str) -> Column:
    """Truncate a numeric value toward zero to int; NaN or out-of-range values become NULL.

    Trip feeds store location ids and passenger counts as floats; the warehouse
    stores them as int, dropping the fraction (1.9 becomes 1, 4.7 becomes 4).
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("int")


def name_key(c: Column | str) -> Column:
    """Comparison key for zone and borough names: case and trailing blanks ignored, accents kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def normalised_base(c: Column | str) -> Column:
    """A base licence number as reported: surrounding blanks removed, upper case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def flag_is_yes(c: Column | str) -> Column:
    """True when a Y/N flag says yes, ignoring blanks and case; NULL or blank counts as no."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.upper(F.trim(c)) == F.lit("Y"), F.lit(False))


def weekday_name(d: Column | str) -> Column:
    """Full English day name of a date, e.g. 'Sunday'."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "EEEE")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end`` for wall-clock timestamps."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    # A difference of wall-clock values is an interval; timestampdiff would go through the session time zone.
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double") / F.lit(60.0)


def hour_start(ts: Column | str) -> Column:
    """Wall-clock timestamp truncated to the hour, kept without a time zone.

    ``date_trunc`` would return a zoned timestamp whose value depends on the
    session time zone; building the NTZ value from its parts does not.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def wall_clock_micros_sql(ts: str) -> str:
    """SQL: microseconds from 1970-01-01 00:00 to a wall-clock timestamp, with no time zone involved."""
    return (f"CAST(CAST(CAST({ts} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(20,6)) "
            "* 1000000 AS BIGINT)")


def trip_id_sql(pickup: str = "pickup_datetime", pickup_loc: str = "pickup_location_id",
                dropoff: str = "dropoff_datetime", dropoff_loc: str = "dropoff_location_id") -> str:
    """SQL of the repeatable surrogate id of a trip: an md5 hash of its trip key.

    Being a pure function of the key, the id survives reloads and updates and
    needs no lookup of the previous fact version. Times enter as wall-clock
    microseconds, so the session time zone cannot change an id.
    """
    return (f"md5(concat_ws('|', CAST({wall_clock_micros_sql(pickup)} AS STRING), CAST({pickup_loc} AS STRING), "
            f"CAST({wall_clock_micros_sql(dropoff)} AS STRING), CAST({dropoff_loc} AS STRING)))")


def all_not_null(*cols: Column | str) -> Column:
    """True when every given column is non-null."""
    out = None
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out = c.isNotNull() if out is None else (out & c.isNotNull())
    return out if out is not None else F.lit(True)
