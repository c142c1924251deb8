"""Reusable column expressions.

All of them compile to JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a callsign: space, tab, newline, carriage
# return, vertical tab and form feed (the ASCII white-space set).
WHITESPACE = " \t\n\r\x0b\x0c"

SECONDS_PER_DAY = 86400


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space; NULL stays NULL, blank becomes ''."""
    return F.btrim(c, F.lit(WHITESPACE))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that NaN counts as a missing reading."""
    return F.nanvl(c, F.lit(None).cast("double"))


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (unlike least/greatest chains)."""
    return F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c)


def epoch_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def label_number(c: Column, digits: int) -> Column:
    """Round half away from zero to `digits` decimals and print with one decimal.

    A value rounded to at most one decimal prints exactly as its shortest decimal
    form that keeps a trailing '.0' (13001.0, 540.0, 1260.4).
    """
    return F.format_string("%.1f", F.round(c, digits))


def first_second(date: dt.date) -> int:
    """The first epoch second of a UTC date."""
    return (date - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def track_key(icao24: Column, time_position: Column) -> Column:
    """Trajectory key '<icao24>_<time_position>' with an integer time; NULL if either is NULL."""
    return F.concat(icao24, F.lit("_"), time_position.cast("string"))


def band(c: Column, width: int) -> Column:
    """Lower edge of the width-wide band holding c, as a whole number; NULL stays NULL."""
    return (F.floor(c / width) * width).cast("bigint")
