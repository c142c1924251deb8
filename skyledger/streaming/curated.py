"""Keep turning landed files into raw, curated and quarantined rows, and optionally
extend trajectories and refresh the marts after each micro-batch.

One streaming query parses each file once; its foreachBatch writes, in order:
raw rows, curated rows, bad files, then (optionally) alerts of the new rows, newest positions, new
trajectory points and the refreshed staging and marts.  Every write of micro-batch N goes to load
`s<N>`, so a batch replayed after a failure
replaces its own output instead of adding to it; the query checkpoint makes the
source resume exactly after the last committed batch.  Files that were handled before, by
the stream or by a batch refresh, are left out before they are parsed.

Exactly repeated raw rows count once across the whole stream: a batch's rows
are de-duplicated among themselves and against raw rows of earlier loads with
the same snapshot times (the table is the state, read through the snapshot
date partitions only).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import epoch_date
from skyledger.operators.cleaning import curate
from skyledger.operators.staging import with_speed_kmh
from skyledger.operators.tracks import track_points
from skyledger.plans.ingest import quarantined, unhandled_files
from skyledger.plans.positions import update_positions
from skyledger.plans.refresh import refresh_derived
from skyledger.plans.track_loads import take_earlier_files, unseen_points
from skyledger.sources.payloads import decode_states, parse_payloads
from skyledger.sources.store import Warehouse
from skyledger.streaming.alerts import alert_feed


def batch_load_id(epoch_id: int) -> str:
    return f"s{epoch_id:010d}"


def unseen_raw(wh: Warehouse, rows: DataFrame, load_id: str) -> DataFrame:
    """Distinct rows of this batch that no earlier load of the raw table holds."""
    rows = rows.select(*schemas.RAW_COLUMNS).distinct()
    dates = {r[0] for r in rows.select(epoch_date(F.col("snapshot_time"))).distinct().collect()}
    times = rows.select("snapshot_time").distinct()
    earlier = (
        wh.read("raw", dates=dates)
        .filter(F.col("load") != F.lit(load_id))
        .join(times, "snapshot_time", "left_semi")
        .select(*schemas.RAW_COLUMNS)
    )
    same = None
    for c in schemas.RAW_COLUMNS:
        cond = rows[c].eqNullSafe(earlier[c])
        same = cond if same is None else same & cond
    return rows.join(earlier, same, "left_anti")


@dataclass
class BatchWriter:
    """The foreachBatch function of the landing stream."""

    wh: Warehouse
    tracks: Warehouse | None = None
    marts: bool = False
    alerts: bool = False
    positions: bool = False

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        load = batch_load_id(epoch_id)
        for wh in {id(w): w for w in (self.wh, self.tracks) if w is not None}.values():
            wh.reload()
        parsed = parse_payloads(unhandled_files(self.wh, batch, load)).persist()
        try:
            raw = decode_states(parsed, keep=("file_name", "received_at"))
            self.wh.append("raw", raw, load)
            curated = curate(unseen_raw(self.wh, raw, load))
            # A refresh between a failed batch and its replay has curated the batch's raw rows already.
            if self.wh.read("cycle_log").filter(F.col("raw_load") == F.lit(load)).isEmpty():
                self.wh.add_rows("curated", curated, load)
            self.wh.append("quarantine", quarantined(self.wh, parsed, load), load)
            if self.alerts:
                self.wh.append("alert_feed", alert_feed(curated), load)
            if self.positions:
                update_positions(self.wh, curated)
            if self.tracks is not None:
                self._extend_tracks(raw, load)
            if self.marts:
                changed = {r[0] for r in raw.select(epoch_date(F.col("snapshot_time"))).distinct().collect()}
                refresh_derived(self.wh, changed)
            self.wh.append("ingest_log", parsed, load)
        finally:
            parsed.unpersist()

    def _extend_tracks(self, raw: DataFrame, load: str) -> None:
        """Append the batch's unseen points; a key in several files keeps the row of the file received first."""
        lineage = ("received_at", "file_name")
        rows = with_speed_kmh(curate(raw, keep=lineage))
        points = self.tracks.spool(track_points(rows, first_by=lineage, keep=lineage), "points")
        self.tracks.append("tracks", unseen_points(self.tracks, points, exclude_load=load), load)
        take_earlier_files(self.tracks, points, load)


def start_landing_stream(
    landed: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    tracks: Warehouse | None = None,
    marts: bool = False,
    trigger: dict | None = None,
    alerts: bool = False,
    positions: bool = False,
):
    """Start the streaming query; `trigger` defaults to every 600 seconds."""
    writer = landed.writeStream.foreachBatch(BatchWriter(wh, tracks, marts, alerts, positions)).option(
        "checkpointLocation", checkpoint
    )
    trigger = trigger or {"processingTime": "600 seconds"}
    return writer.trigger(**trigger).start()
