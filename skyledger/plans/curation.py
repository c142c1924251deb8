"""Curate raw dates into the curated table and keep staging in step with it.

Both steps work date by date: curated rows of a date depend only on that date's raw rows,
and staged rows only on their own curated row.  Whether a row is of the newest second is
worked out on reading, so a newer second rewrites no older date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import epoch_date
from skyledger.operators.cleaning import curate, require_position
from skyledger.operators.marts import ground_counts
from skyledger.operators.staging import with_speed_kmh
from skyledger.sources.store import Warehouse, in_dates, in_ranges


def curated_by_time(raw: DataFrame) -> DataFrame:
    """Curated rows, divided by ranges of snapshot time and aircraft, in which equal raw rows lie together.

    They are in order, so that sums over the stored rows don't depend on where the ranges end.
    """
    ranges = in_ranges(require_position(raw.select(*schemas.RAW_COLUMNS)), "snapshot_time", "icao24")
    dated = curate(ranges).withColumn("snapshot_date", epoch_date(F.unix_seconds("extracted_at")))
    return dated.sortWithinPartitions("snapshot_date", "extracted_at", *[c for c in schemas.CURATED.fieldNames() if c != "extracted_at"])


def curate_dates(wh: Warehouse, dates: set | None = None) -> None:
    """Curate the raw rows of `dates` (all dates when None) and replace those dates only.

    Exactly repeated raw rows share their snapshot time and hence their date, so
    de-duplicating date by date equals de-duplicating the whole archive.  Rows that a
    stream has curated are among these raw rows, and are replaced with the rest of their date.
    Rows are moved once: ranges of time hold all copies of a row, and few dates each.
    """
    if dates is not None and not dates:
        return
    curated = curated_by_time(wh.read("raw", dates=dates))
    if dates is None:
        wh.overwrite("curated", curated, gathered=True)
    else:
        wh.replace_dates("curated", curated, dates, gathered=True)


def refresh_staging(wh: Warehouse, changed: set | None = None) -> set | None:
    """Stage the `changed` curated dates again; returns the dates rewritten (None: all)."""
    if changed is None or not wh.exists("staged"):
        wh.overwrite("staged", with_speed_kmh(wh.read("curated")), gathered=True)
        return None
    if changed:
        wh.replace_dates("staged", with_speed_kmh(wh.read("curated", dates=changed)), changed, gathered=True)
    return changed


def latest_counts(newest: DataFrame) -> DataFrame:
    """The newest second's staged rows counted by date, country and ground flag."""
    dated = newest.withColumn("snapshot_date", epoch_date(F.unix_seconds("extracted_at")))
    return ground_counts(dated, by=("time_position", "snapshot_date"))


def remember_latest(wh: Warehouse, affected: set | None) -> None:
    """Count the rows of the newest second by date, country and ground flag, after `affected` dates were staged."""
    if affected is not None and not affected:
        return
    staged = wh.read("staged", dates=affected)
    newest = staged.filter(F.col("time_position") == staged.agg(F.max("time_position")).scalar())
    counts = latest_counts(newest)
    if affected is not None:
        others = wh.read("latest").filter(~F.coalesce(in_dates("snapshot_date", affected), F.lit(False)))
        counts = wh.spool(others.unionByName(counts), "latest-seconds")
        counts = counts.filter(F.col("time_position") == counts.agg(F.max("time_position")).scalar())
    wh.overwrite("latest", counts)
