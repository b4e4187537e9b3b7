"""Clock repair and date parsing for field forms and photo metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from troutline.functions.text import col_

# Time zone of the survey area; field tablets sometimes record UTC instead.
SURVEY_TIME_ZONE = "America/Vancouver"


def repair_clock(ts: str | Column, time_correct: str | Column, zone: str = SURVEY_TIME_ZONE) -> Column:
    """Local wall time of a form clock.

    Where ``time_correct`` is false or null the tablet stored UTC, so the
    clock is read as UTC and converted to ``zone``; true leaves it.
    """
    ts, flag = col_(ts), col_(time_correct)
    return F.when(F.coalesce(flag, F.lit(False)), ts).otherwise(
        F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)
    )


def instant_as_utc_clock(ts: str | Column) -> Column:
    """A UTC instant as a UTC wall clock (TIMESTAMP_NTZ), whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), col_(ts).cast("timestamp"))


def parse_exif_time(text: str | Column) -> Column:
    """EXIF ``yyyy:MM:dd HH:mm:ss`` text to a wall clock; zero or bad dates give null."""
    t = col_(text)
    m = r"^\s*(\d{4}):(\d{2}):(\d{2})[ T](\d{2}):(\d{2}):(\d{2})\s*$"
    p = [F.regexp_extract(t, m, i).try_cast("int") for i in range(1, 7)]
    return F.when(t.rlike(m), F.try_make_timestamp_ntz(p[0], p[1], p[2], p[3], p[4], p[5]))


def parse_dmy_time(text: str | Column) -> Column:
    """Reader-log ``dd/MM/yyyy HH:mm:ss`` text to a wall clock; bad text gives null."""
    t = col_(text)
    m = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})\s*$"
    p = [F.regexp_extract(t, m, i).try_cast("int") for i in range(1, 7)]
    return F.when(t.rlike(m), F.try_make_timestamp_ntz(p[2], p[1], p[0], p[3], p[4], p[5]))


# Day zero of spreadsheet serial dates (the 1900 date system, as written by
# spreadsheet programs that count the non-existent 1900-02-29).
SERIAL_DATE_EPOCH = "1899-12-30"


def excel_serial_time(serial: str | Column) -> Column:
    """Spreadsheet serial day number to a wall-clock timestamp.

    The whole part counts days from 1899-12-30 and the fraction is the time
    of day, rounded to the second; null or non-numeric input gives null.
    """
    n = col_(serial).try_cast("double")
    days = F.floor(n).cast("int")
    secs = F.round((n - F.floor(n)) * 86400.0, 0).cast("decimal(18,6)")
    base = F.date_add(F.lit(SERIAL_DATE_EPOCH).cast("date"), days).cast("timestamp_ntz")
    return base + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
