"""One batch refresh cycle over a warehouse.

ingest -> curate the pending dates -> bring staging in step -> refresh the three
marts -> append new trajectory points -> mark the raw loads done -> report row
counts.  Curated rows, staging and marts go live together, when all of them are written:
readers see the tables of the last complete cycle until then, also if a cycle fails.  A raw
load stays pending until a cycle finishes, so a cycle stopped by
a failure is completed by the next one; every step is safe to repeat.  A second
cycle on the same landed files parses and writes nothing new and reports the same counts.

Work grows with the new data, not with history: curation, staging and the
alerts mart are rewritten for the dates with new rows only, and the two aggregate
marts are summed from small per-date partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger import schemas
from skyledger.functions import epoch_date
from skyledger.operators.alerts import flight_alerts
from skyledger.operators.marts import (
    altitude_buckets_from_sums,
    bucket_sums,
    country_traffic_from_counts,
    ground_counts,
)
from skyledger.plans.curation import curate_dates, refresh_staging, remember_latest
from skyledger.plans.ingest import ingest_payloads
from skyledger.plans.positions import update_positions
from skyledger.plans.track_loads import append_staged
from skyledger.session import new_load_id
from skyledger.sources.store import BASE_LOAD, Warehouse

REPORTED = ("raw", "quarantine", "curated", "staged", "flight_alerts", "country_traffic", "altitude_buckets", "tracks")

COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def refresh_marts(wh: Warehouse, affected: set | None = None) -> None:
    """Rewrite the alerts mart and per-date partial counts for `affected` dates (None: all),
    then overwrite country traffic and altitude buckets from the partial counts."""
    if affected is not None and not affected and wh.exists("altitude_buckets"):
        return
    staged = wh.read("staged", dates=affected)
    date = ("snapshot_date",)
    parts = {
        "flight_alerts": flight_alerts(staged, keep=(*date, "time_position")),
        "traffic_by_date": ground_counts(staged, by=date),
        "buckets_by_date": bucket_sums(staged, by=date),
    }
    for name, rows in parts.items():
        gathered = name == "flight_alerts"
        if affected is None:
            wh.overwrite(name, rows, gathered=gathered)
        else:
            wh.replace_dates(name, rows, affected, gathered=gathered)
    wh.overwrite("country_traffic", country_traffic_from_counts(wh.read("traffic_by_date"), wh.read("latest")))
    wh.overwrite("altitude_buckets", altitude_buckets_from_sums(wh.read("buckets_by_date")))


def refresh_derived(wh: Warehouse, changed: set | None = None) -> set | None:
    """Bring staging and the marts in step with the `changed` curated dates; they go live together."""
    with wh.together():
        affected = refresh_staging(wh, changed)
        remember_latest(wh, affected)
        refresh_marts(wh, affected)
    return affected


def table_counts(wh: Warehouse, names=REPORTED) -> DataFrame:
    """Row count of each named table (Parquet footers answer these counts)."""
    counts = [(n, wh.read(n).count()) for n in names]
    return wh.spark.createDataFrame(counts, COUNTS)


def pending_raw(wh: Warehouse) -> tuple[set, set]:
    """Raw loads no finished cycle has processed, and their snapshot dates.

    Only pending (load, date) pairs reach the driver; finished loads are removed
    by an anti-join against the cycle log.  A base archive is scanned for its
    dates only until the first cycle over it has finished.
    """
    log = wh.read("cycle_log").select(F.col("raw_load").alias("load"))
    stored = wh.read("raw", base=False)
    pairs = stored.select("load", "snapshot_date").distinct().join(log, "load", "left_anti").collect()
    loads, dates = {load for load, _ in pairs}, {d for _, d in pairs}
    if wh.has_base("raw") and log.filter(F.col("load") == F.lit(BASE_LOAD)).isEmpty():
        base = wh.read("raw").filter(F.col("load") == F.lit(BASE_LOAD))
        loads.add(BASE_LOAD)
        dates |= {r[0] for r in base.select("snapshot_date").distinct().collect()}
    return loads, dates


def refresh_cycle(wh: Warehouse, landed: DataFrame, load_id: str | None = None) -> DataFrame:
    """Run one cycle over the landed files (`schemas.LANDED`); returns each table's row count."""
    load_id = load_id or new_load_id()
    wh.reload()
    ingest_payloads(wh, landed, load_id)
    loads, dates = pending_raw(wh)
    if loads or not wh.exists("altitude_buckets"):
        with wh.together():
            curate_dates(wh, dates)
            affected = refresh_derived(wh, dates)
            if wh.exists("positions"):
                update_positions(wh, wh.read("curated", dates=dates))
        new_rows = wh.read("staged", dates=None if affected is None else dates)
        days = {r[0] for r in new_rows.select(epoch_date(F.col("time_position"))).distinct().collect()}
        append_staged(wh, new_rows, load_id, days)
    if loads:
        done = wh.spark.createDataFrame([(x,) for x in sorted(loads)], schemas.CYCLE_LOG)
        wh.append("cycle_log", done, load_id)
    return table_counts(wh)
