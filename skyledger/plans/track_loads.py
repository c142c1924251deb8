"""Incremental loads into the stored trajectory table.

The stored table is the state: a point is appended when its key is not stored
yet.  Keys are compared within their key-date partition only, which is exact
because equal keys have equal time text and hence equal key dates; a load
therefore reads just the partitions of the days it touches, however long the
history grows.  NULL stored keys block nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger import schemas
from skyledger.operators.flights import flight_points
from skyledger.operators.track_errors import MAX_KMH, mark_errors, with_jumps
from skyledger.operators.tracks import track_points
from skyledger.functions import epoch_date, track_key
from skyledger.session import new_load_id
from skyledger.sources.store import Warehouse, in_ranges, key_date, key_time


def index_keys(wh: Warehouse) -> None:
    """Write the keys of a history kept in place as `track_keys`, by date and in order of time."""
    keys = wh.bases["tracks"].select("track_id").filter(F.col("track_id").isNotNull())
    keys = keys.withColumn("key_date", key_date(F.col("track_id"))).withColumn("_time", key_time(F.col("track_id")))
    ordered = keys.repartitionByRange("key_date", "_time").sortWithinPartitions("key_date", "_time")
    wh.overwrite("track_keys", ordered, gathered=True)


def stored_keys(
    wh: Warehouse, dates: set, exclude_load: str | None = None, seconds: list[tuple[int, int]] | None = None
) -> DataFrame:
    """(key_date, track_id) of the stored points whose keys are of `dates`, read through those dates only.

    The keys of a history kept in place, which has no partitions of its own, are written
    once as an index by key date (`track_keys`), so later loads do not scan that history.
    With `seconds`, only keys whose time lies in one of these ranges are wanted, and a scan
    skips the parts of a day that have none.  Files from before `key_second` was stored are read whole.
    """
    stored = wh.read("tracks", dates=dates, base=False).filter(~F.col("load").eqNullSafe(F.lit(exclude_load)))
    keys = stored.select("key_date", "track_id", "key_second")
    if wh.has_base("tracks"):
        if not wh.exists("track_keys"):
            index_keys(wh)
        keys = keys.union(wh.read("track_keys", dates=dates).select("key_date", "track_id", "key_second"))
    if seconds is not None:
        wanted = F.col("key_second").isNull()
        for first, last in seconds:
            wanted = wanted | F.col("key_second").between(first, last)
        keys = keys.filter(wanted)
    return keys.filter(F.col("track_id").isNotNull()).select("key_date", "track_id")


def unseen_points(
    wh: Warehouse,
    points: DataFrame,
    exclude_load: str | None = None,
    dates: set | None = None,
    seconds: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Points (one per key) whose key the stored table lacks, read through their key dates only.

    `exclude_load` ignores one load's own rows (a retried load must not block
    itself); `dates` and `seconds` may pass the dates and the ranges of time of the keys when
    the caller knows them.
    """
    if dates is None:
        dates = {r[0] for r in points.select(key_date(F.col("track_id"))).distinct().collect()}
    # A key implies its date; joined by key alone, points that were just grouped by key stay where they are.
    return points.join(stored_keys(wh, dates, exclude_load, seconds).select("track_id"), "track_id", "left_anti")


def new_points(wh: Warehouse, staged: DataFrame, load_id: str, dates: set) -> DataFrame:
    """The trajectory points of staged rows whose key no other load has stored, divided by ranges of time.

    `dates` are days that include all key dates.  The stored keys travel with the rows and come
    first in their order, so one movement finds the first row of each key, leaves out the
    stored ones and brings the rows of a date together.
    """
    text = F.col("track_id")
    last = F.substring_index(text, "_", -1)
    stored = stored_keys(wh, dates, load_id).select(
        text, text.substr(F.lit(1), F.length(text) - F.length(last) - 1).alias("icao24"), last.try_cast("bigint").alias("time_position")
    )
    # Keys of any other form equal no new key.
    stored = stored.filter(text == track_key(F.col("icao24"), F.col("time_position"))).drop("track_id")
    columns = [c for c in schemas.TRACK_COLUMNS if c != "track_id"]
    rows = staged.filter(F.col("callsign").isNotNull() & F.col("time_position").isNotNull()).select(*columns, "extracted_at", F.lit(True).alias("_new"))
    rows = rows.unionByName(stored.select("*", F.lit("").alias("callsign"), F.lit(False).alias("_new")), allowMissingColumns=True)
    # Without an aircraft there is no key, and all such rows are of one group.
    rows = rows.withColumn("_second", F.when(F.col("icao24").isNotNull(), F.col("time_position")))
    points = track_points(in_ranges(rows, "_second", "icao24"), first_by=("_new",), partition_by=("_second", "icao24"), keep=("_new",))
    return points.filter("_new").select(*schemas.TRACK_COLUMNS)


def take_earlier_files(wh: Warehouse, points: DataFrame, load_id: str) -> None:
    """Give stored points the values of a file that was received before the one they came from.

    Files received at the same time may reach a stream in either order, or late.  `points`
    carry received_at and file_name; a stored point of another load whose file comes later
    in that order takes the new values and stays where it is.  Only the loads and dates with
    such points are rewritten.
    """
    points = points.withColumn("key_date", key_date(F.col("track_id")))
    dates = {r[0] for r in points.select("key_date").distinct().collect()}
    stored = wh.read("tracks", dates=dates, base=False).filter((F.col("load") != F.lit(load_id)) & F.col("file_name").isNotNull())
    columns = [*schemas.TRACK_COLUMNS, "received_at", "file_name"]
    new = points.select("key_date", "track_id", F.struct(*columns).alias("new"))
    pairs = stored.join(new, ["key_date", "track_id"]).filter(F.struct("new.received_at", "new.file_name") < F.struct("received_at", "file_name"))
    earlier = wh.spool(pairs.select("key_date", "load", "track_id", "new"), "earlier-points")
    for load in sorted(r[0] for r in earlier.select("load").distinct().collect()):
        changes = earlier.filter(F.col("load") == F.lit(load)).select("key_date", "track_id", "new")
        touched = {r[0] for r in changes.select("key_date").distinct().collect()}
        rows = wh.read("tracks", dates=touched, base=False).filter(F.col("load") == F.lit(load)).join(changes, ["key_date", "track_id"], "left")
        rows = rows.select(*[F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col(f"new.{c}")).alias(c) for c in columns])
        wh.append("tracks", wh.spool(rows, "corrected-points"), load)


def append_tracks(wh: Warehouse, points: DataFrame, load_id: str | None = None) -> DataFrame:
    """Append the points (one per key, `schemas.TRACKS`) whose key is not stored; return them.

    The points are spooled first, so that the day list, the anti-join and the write all see one
    computation of them.  Rerunning a load id replaces that load's own files, and a fresh rerun
    appends nothing.
    """
    load_id = load_id or new_load_id()
    points = wh.spool(points.select(*schemas.TRACK_COLUMNS), "points")
    wh.append("tracks", unseen_points(wh, points, load_id), load_id)
    return wh.load("tracks", load_id)


def append_staged(wh: Warehouse, staged: DataFrame, load_id: str, dates: set) -> None:
    """Append the trajectory points of staged rows, as append_tracks does for points; `dates` include all key dates."""
    wh.append("tracks", new_points(wh, staged, load_id, dates), load_id, gathered=True)


def clean_tracks(wh: Warehouse, tracks: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Store the sound points of all flights as `clean_tracks` and the others as `track_errors`; returns both, marked.

    The tracks themselves stay as they are.
    """
    points = wh.spool(with_jumps(flight_points(tracks), max_kmh), "flight-points")
    marked = wh.spool(mark_errors(points, max_kmh), "marked-points").withColumn("key_date", epoch_date(F.col("time_position")))
    with wh.together():
        wh.overwrite("clean_tracks", marked.filter(~F.col("is_error")))
        wh.overwrite("track_errors", marked.filter("is_error"))
    parts = [wh.read(name, columns=True).withColumn("is_error", F.lit(wrong)) for name, wrong in (("clean_tracks", False), ("track_errors", True))]
    return parts[0].union(parts[1])


def import_tracks(wh: Warehouse, stored: DataFrame, load_id: str = "import") -> None:
    """Bring an existing trajectory table into the warehouse layout, rows unchanged."""
    wh.append("tracks", stored, load_id)


def replay_track_loads(wh: Warehouse, staged: DataFrame, prefix: str | None = None) -> DataFrame:
    """Load staged rows into the trajectory table one snapshot time at a time, in time order.

    Each snapshot's points (the track_points rule within the snapshot) are
    appended before the next snapshot is read; all steps of one replay add
    their files to one load, so the table's folder count does not grow with
    the number of snapshots.  The points
    of every snapshot are computed in one job first (first row per snapshot and
    key) and spooled partitioned by snapshot time, so each step reads one small
    partition folder and runs one anti-join and one plain append (each step's
    load name is used once; rerunning the replay appends only what is still
    missing).  A step compares its points with stored keys of the same minutes only, so
    its work follows the snapshot's size and not the day's.  Returns all appended points.
    """
    prefix = prefix or f"replay-{new_load_id()}"
    spool = f"{wh.root}/_spool/replay"
    points = track_points(
        staged.select(*schemas.STAGED_COLUMNS).withColumn("_snapshot", F.unix_seconds("extracted_at")),
        partition_by=("_snapshot",),
    )
    dated = points.withColumn("_day", epoch_date(F.col("time_position"))).hint("rebalance", F.col("_snapshot"))
    dated.write.mode("overwrite").partitionBy("_snapshot", "_day").parquet(spool)
    plan: dict[int, dict] = {}
    layout = wh.spark.read.schema(
        schemas.with_fields(schemas.TRACKS, [("_snapshot", T.LongType()), ("_day", T.DateType())])
    ).parquet(spool)
    spans = layout.groupBy("_snapshot", "_day").agg(F.min("time_position"), F.max("time_position"))
    for snap, day, first, last in spans.collect():
        plan.setdefault(snap, {})[day] = (first, last)
    for t in sorted(plan):
        step = wh.spark.read.schema(schemas.TRACKS).parquet(f"{spool}/_snapshot={t}")
        new = unseen_points(wh, step, dates=set(plan[t]), seconds=list(plan[t].values()))
        wh.append("tracks", new, prefix, replace=False)
    return wh.load("tracks", prefix)
