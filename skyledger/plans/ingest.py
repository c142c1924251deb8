"""Archive landed payloads: append unseen snapshots to raw, quarantine bad files.

Every file is handled once: its name goes to `ingest_log` when its rows are stored, and
files named there are left out before anything is parsed.  A file is also skipped when its payload
time is already archived, so reruns append nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import epoch_date
from skyledger.session import new_load_id
from skyledger.sources.payloads import STATUS_OK, decode_states, distinct_files, parse_payloads
from skyledger.sources.store import Warehouse


def unhandled_files(wh: Warehouse, landed: DataFrame, load_id: str | None = None) -> DataFrame:
    """The distinct landed files that no load, or only load `load_id`, has handled."""
    log = wh.read("ingest_log").filter(~F.col("load").eqNullSafe(F.lit(load_id)))
    return distinct_files(landed.join(log.select("file_name"), "file_name", "left_anti"))


def quarantined(wh: Warehouse, parsed: DataFrame, load_id: str | None = None) -> DataFrame:
    """The quarantine rows of the bad files among `parsed` that no load, or only load `load_id`, has stored."""
    known = wh.read("quarantine").filter(~F.col("load").eqNullSafe(F.lit(load_id)))
    bad = parsed.filter(F.col("status") != F.lit(STATUS_OK)).select("file_name", "received_at", "snapshot_time", "status")
    return bad.join(known.select("file_name"), "file_name", "left_anti")


def ingest_payloads(wh: Warehouse, landed: DataFrame, load_id: str | None = None) -> DataFrame:
    """Append decoded rows of not-yet-archived snapshots; return the appended rows.

    The parsed payloads are spooled once (the parse is the costly step and
    feeds three outputs).  Only the archive partitions of the payloads' dates
    are read to find already archived snapshot times.
    """
    load_id = load_id or new_load_id()
    parsed = wh.spool(parse_payloads(unhandled_files(wh, landed)), "parsed")
    dates = {r[0] for r in parsed.select(epoch_date(F.col("snapshot_time"))).distinct().collect()}
    if not dates:
        return wh.load("raw", load_id)
    times = parsed.select("snapshot_time").distinct()
    archived = wh.read("raw", dates=dates).select("snapshot_time").join(times, "snapshot_time", "left_semi").distinct()
    # The times are few and short; the payloads stay where they are.
    fresh = parsed.join(F.broadcast(archived), "snapshot_time", "left_anti")
    # Once a time is in raw its files count as archived, so their bad ones must be stored by then.
    wh.append("quarantine", quarantined(wh, fresh), load_id)
    wh.append("raw", decode_states(fresh), load_id)
    wh.append("ingest_log", parsed, load_id)
    return wh.load("raw", load_id)


def import_raw(wh: Warehouse, raw: DataFrame, load_id: str = "import") -> None:
    """Bring an existing raw archive (schema `schemas.RAW`) into the warehouse layout."""
    wh.append("raw", raw, load_id)
