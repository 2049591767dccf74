"""Time expressions: local calendar to UTC, calendar parts and cyclical encodings.

Sessions run in UTC (see :mod:`panelcast.session`).  Local wall-clock values are
``TIMESTAMP_NTZ``; instants are ``TIMESTAMP``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Madrid"


def local_timestamp(year: Column, month: Column, day: Column, hour: Column,
                    minute: int = 0) -> Column:
    """Naive local time from calendar parts; NULL for impossible dates (30 Feb, day 32)."""
    return F.try_make_timestamp_ntz(year, month, day, hour, F.lit(minute), F.lit(0))


def local_date(year: Column, month: Column, day: Column) -> Column:
    """Local calendar date, NULL when impossible."""
    return F.to_date(local_timestamp(year, month, day, F.lit(0)))


def local_to_utc(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a naive local time to a UTC instant under the ingest DST policy.

    A repeated autumn hour is read as standard time (the later instant); a spring-gap
    hour does not exist and gives NULL.  The conversion ``u`` picks the earlier offset
    for repeated hours and shifts gap hours forward, so we take ``u + 1h`` when it maps
    back to the same wall clock, else ``u`` when that does, else NULL.
    """
    z, utc = F.lit(zone), F.lit("UTC")
    u = F.convert_timezone(z, utc, local)
    later = u + F.expr("INTERVAL 1 HOUR")
    chosen = (F.when(F.convert_timezone(utc, z, later) == local, later)
              .when(F.convert_timezone(utc, z, u) == local, u))
    # NTZ holding UTC wall time -> instant, independent of the session zone.
    return F.timestamp_seconds(F.unix_timestamp(chosen))


def utc_to_local(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def utc_hour_from_iso(c: Column) -> Column:
    """'YYYY-MM-DDTHH:MM' read as a UTC instant; malformed or impossible gives NULL."""
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    ntz = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"),
                 F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz"))
    return F.timestamp_seconds(F.unix_timestamp(ntz))


def day_first_date(c: Column) -> Column:
    """'d/m/yyyy' (day first, optional zero padding) as a date; impossible dates give NULL."""
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    parts = F.split(text, "/")
    ok = text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")
    d = F.try_make_timestamp_ntz(parts.getItem(2).try_cast("int"), parts.getItem(1).try_cast("int"),
                                 parts.getItem(0).try_cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, F.to_date(d))


def iso_utc_string(ts: Column) -> Column:
    """ISO-8601 text with offset, e.g. '2024-01-01T00:00:00+00:00' (session is UTC)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def day_name(ts: Column) -> Column:
    """English weekday name ('Monday' ... 'Sunday')."""
    return F.date_format(ts, "EEEE")


def cyclical(x: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*x/period."""
    angle = F.lit(2.0 * math.pi) * x.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_features(origin: Column, zone: str = LOCAL_ZONE) -> list[Column]:
    """Seven calendar features of an origin instant, in the local zone.

    hour_{sin,cos} (period 24), day_of_week_{sin,cos} (Monday = 0, period 7),
    day_of_year_{sin,cos} (period 365.25) and the integer weekend flag.
    """
    local = utc_to_local(origin, zone)
    hour = F.hour(local)
    weekday = F.weekday(local)
    doy = F.dayofyear(local)
    hs, hc = cyclical(hour, 24)
    ws, wc = cyclical(weekday, 7)
    ds, dc = cyclical(doy, 365.25)
    return [
        hs.alias("hour_sin"), hc.alias("hour_cos"),
        ws.alias("day_of_week_sin"), wc.alias("day_of_week_cos"),
        ds.alias("day_of_year_sin"), dc.alias("day_of_year_cos"),
        (weekday >= 5).cast("int").alias("is_weekend"),
    ]
