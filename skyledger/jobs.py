"""Named jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

`folder` holds the input tables (see skyledger.sources.tables).  Read-only jobs
are lazy DataFrames over those tables.  Jobs that store tables (the archive,
curated and staged data, marts, trajectories, streams) write into a fresh
warehouse under the session's checkpoint directory and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import alerts as al
from skyledger.operators import encounters, flights, incidents, marts, replay, reports, selection, serving, tiles, tracks
from skyledger.operators.cleaning import curate, curate_rows, newest_position_time
from skyledger.operators.staging import stage, with_speed_kmh
from skyledger.plans import archive, curation, ingest, refresh, stored_tables, track_loads, views
from skyledger.plans import sql_reports as reports_sql
from skyledger.session import scratch_folder
from skyledger.sources import payloads, tables
from skyledger.sources.store import Warehouse


def staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows derived from the raw archive of `folder`."""
    raw = tables.read_state_vectors(spark, folder)
    return stage(curate(raw), newest_position_time(raw))


def point_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's trajectory points; repeated rows need no removal first, as one row of a key is kept anyway."""
    return tracks.track_points(with_speed_kmh(curate_rows(tables.read_state_vectors(spark, folder))))


def alert_rows(spark: SparkSession, folder: str) -> DataFrame:
    return al.flight_alerts(staged_rows(spark, folder))


def current_rows(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return serving.current_flights(staged_rows(spark, folder), countries)


def stored_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The trajectory table after appending this archive's new points to the stored history."""
    history = tables.read_track_history(spark, folder)
    return tracks.with_new_points(history, point_rows(spark, folder))


# ---- marts and serving -------------------------------------------------------------------


def flight_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the alerts mart; returns what it holds."""
    wh, staged = new_warehouse(spark, "flight-alerts"), staged_rows(spark, folder)
    with wh.together():
        wh.overwrite("latest", curation.latest_counts(staged.filter("is_latest")))
        wh.overwrite("flight_alerts", al.flight_alerts(staged, keep=("extracted_at", "time_position")))
    return wh.read("flight_alerts", columns=True)


def country_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the country-traffic mart; returns what it holds."""
    wh = new_warehouse(spark, "country-traffic")
    wh.overwrite("country_traffic", marts.country_traffic(staged_rows(spark, folder)))
    return marts.in_traffic_order(wh.read("country_traffic", columns=True))


def altitude_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the altitude-buckets mart; returns what it holds."""
    wh = new_warehouse(spark, "altitude-buckets")
    wh.overwrite("altitude_buckets", marts.altitude_buckets(staged_rows(spark, folder)))
    return wh.read("altitude_buckets", columns=True).orderBy("altitude_range")


def current_flights(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return current_rows(spark, folder, countries)


def active_alerts(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return al.active_alerts(alert_rows(spark, folder), countries)


def map_points(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return serving.map_points(current_rows(spark, folder, countries))


def country_options(spark: SparkSession, folder: str) -> DataFrame:
    return serving.country_options(staged_rows(spark, folder))


def fleet_counts(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return serving.fleet_counts(current_rows(spark, folder, countries))


def mean_airborne_speed(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return serving.mean_airborne_speed(current_rows(spark, folder, countries))


def last_snapshot_time(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return serving.last_snapshot_time(current_rows(spark, folder, countries))


def fleet_kpis(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return serving.fleet_kpis(current_rows(spark, folder, countries))


def map_center(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return serving.map_center(current_rows(spark, folder, countries))


def altitude_counts(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return serving.altitude_counts(current_rows(spark, folder, countries))


def altitude_profile(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return serving.altitude_profile(current_rows(spark, folder, countries))


def top_current_countries(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    return serving.top_current_countries(current_rows(spark, folder, countries))


# ---- reports -------------------------------------------------------------------------------


def speed_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.speed_sample(staged_rows(spark, folder))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_countries(staged_rows(spark, folder))


def alert_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.alert_sample(alert_rows(spark, folder))


def altitude_density(spark: SparkSession, folder: str) -> DataFrame:
    return reports.altitude_density(staged_rows(spark, folder))


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.alert_incidents(staged_rows(spark, folder))


def traffic_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return tiles.traffic_tiles(staged_rows(spark, folder))


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.close_encounters(staged_rows(spark, folder))


# ---- trajectories --------------------------------------------------------------------------


def track_points(spark: SparkSession, folder: str) -> DataFrame:
    return point_rows(spark, folder)


def busiest_callsign(stored: DataFrame):
    """The named callsign with the most stored points (ties: smallest), as a scalar subquery."""
    return (
        stored.filter(F.col("callsign") != F.lit(""))
        .groupBy("callsign")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("callsign"))
        .limit(1)
        .select("callsign")
        .scalar()
    )


def trajectory(spark: SparkSession, folder: str, callsign: str | None = None) -> DataFrame:
    """One callsign's route; without an argument, the callsign with the most stored points."""
    stored = stored_tracks(spark, folder)
    return tracks.trajectory(stored, busiest_callsign(stored) if callsign is None else callsign)


def track_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_summary(stored_tracks(spark, folder))


def track_center(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_center(stored_tracks(spark, folder))


def track_paths(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_paths(stored_tracks(spark, folder))


def track_last_position(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_last_position(stored_tracks(spark, folder))


def flight_legs(spark: SparkSession, folder: str) -> DataFrame:
    return flights.flight_legs(stored_tracks(spark, folder))


def traffic_replay(spark: SparkSession, folder: str) -> DataFrame:
    return replay.traffic_replay(stored_tracks(spark, folder))


def clean_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sound points of all flights apart from the erroneous ones; returns both, marked."""
    return track_loads.clean_tracks(new_warehouse(spark, "clean-tracks"), stored_tracks(spark, folder))


def track_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_key_audit(tables.read_track_history(spark, folder))


# ---- per-request answers -------------------------------------------------------------------


def trajectory_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return selection.trajectory_lookups(tables.read_track_requests(spark, folder), stored_tracks(spark, folder))


def track_summary_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return selection.track_summary_lookups(
        tables.read_track_requests(spark, folder), stored_tracks(spark, folder)
    )


def dashboard_by_selection(spark: SparkSession, folder: str) -> DataFrame:
    return selection.dashboard_by_selection(tables.read_track_requests(spark, folder), current_rows(spark, folder))


def active_alerts_by_selection(spark: SparkSession, folder: str) -> DataFrame:
    return selection.active_alerts_by_selection(tables.read_track_requests(spark, folder), alert_rows(spark, folder))


def altitude_profile_by_selection(spark: SparkSession, folder: str) -> DataFrame:
    return selection.altitude_profile_by_selection(
        tables.read_track_requests(spark, folder), current_rows(spark, folder)
    )


def top_countries_by_selection(spark: SparkSession, folder: str) -> DataFrame:
    return selection.top_countries_by_selection(
        tables.read_track_requests(spark, folder), current_rows(spark, folder)
    )


# ---- payloads and storage ------------------------------------------------------------------


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty warehouse in a new folder under the session's checkpoint directory."""
    return Warehouse(spark, scratch_folder(spark, purpose))


def seeded_warehouse(spark: SparkSession, folder: str, purpose: str, raw=True, history=True) -> Warehouse:
    """A new warehouse whose raw archive and stored trajectories are the folder's tables.

    The tables are read where they lie, as the warehouse's base rows; only new
    rows are written, under the warehouse's own folder.
    """
    bases = {}
    if raw:
        bases["raw"] = tables.read_state_vectors(spark, folder)
    if history:
        bases["tracks"] = tables.read_track_history(spark, folder)
    return Warehouse(spark, scratch_folder(spark, purpose), bases)


def decode_states(spark: SparkSession, folder: str) -> DataFrame:
    files = payloads.distinct_files(tables.read_landed_payloads(spark, folder))
    return payloads.decode_states(payloads.parse_payloads(files))


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every distinct landed file; files that are not ok go to the quarantine table."""
    wh = new_warehouse(spark, "validate")
    checked = wh.spool(payloads.validate_payloads(payloads.distinct_files(tables.read_landed_payloads(spark, folder))), "validated")
    wh.append("quarantine", checked.filter(F.col("status") != F.lit(payloads.STATUS_OK)), "validate")
    return checked


def ingest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, "ingest", history=False)
    return ingest.ingest_payloads(wh, tables.read_landed_payloads(spark, folder))


def curate_flights(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, "curate", history=False)
    curation.curate_dates(wh)
    return wh.read("curated", columns=True)


def stage_flights(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, "stage", history=False)
    with wh.together():
        curation.curate_dates(wh)
        curation.remember_latest(wh, curation.refresh_staging(wh))
    return wh.read("staged", columns=True)


def append_tracks(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, "append-tracks", raw=False)
    return track_loads.append_tracks(wh, point_rows(spark, folder))


def replay_track_loads(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, "replay-tracks", raw=False)
    return track_loads.replay_track_loads(wh, staged_rows(spark, folder))


def refresh_cycle(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, "refresh")
    return refresh.refresh_cycle(wh, tables.read_landed_payloads(spark, folder))


def refreshed_warehouse(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    """A warehouse over the folder's tables after one refresh cycle."""
    wh = seeded_warehouse(spark, folder, purpose)
    refresh.refresh_cycle(wh, tables.read_landed_payloads(spark, folder))
    return wh


def check_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run a refresh, then the data tests over the tables it stored."""
    return stored_tables.check_models(refreshed_warehouse(spark, folder, "check-models"))


def live_board(spark: SparkSession, folder: str, countries=None) -> DataFrame:
    """Run a refresh, then answer all panels of the live view from the tables it stored."""
    return stored_tables.live_board(refreshed_warehouse(spark, folder, "live-board"), countries)


def sql_reports(spark: SparkSession, folder: str, statements: dict[str, str] | None = None) -> DataFrame:
    """Run a refresh, then answer SQL reports, the usual four or the caller's own, from the tables it stored."""
    return reports_sql.sql_reports(refreshed_warehouse(spark, folder, "sql-reports"), statements)


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw archive into few files without repeated rows."""
    return archive.compact_archive(seeded_warehouse(spark, folder, "compact-archive", history=False))


def repair_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trajectories with every point under its valid key exactly once."""
    return stored_tables.repair_tracks(seeded_warehouse(spark, folder, "repair-tracks", raw=False))


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Run a refresh, register the input and stored tables as views, and count each view's rows through SQL."""
    inputs = {
        "state_vectors": tables.read_state_vectors(spark, folder),
        "landed_payloads": tables.read_landed_payloads(spark, folder),
        "track_history": tables.read_track_history(spark, folder),
        "track_requests": tables.read_track_requests(spark, folder),
    }
    names = views.register_views(spark, inputs | views.warehouse_views(refreshed_warehouse(spark, folder, "sql-views")))
    union = " union all ".join(f"select '{n}' as view_name, count(*) as row_count from {n}" for n in names)
    return views.run_sql(spark, union)


def aircraft_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.aircraft_activity(staged_rows(spark, folder))


def hourly_country_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_country_traffic(staged_rows(spark, folder))


def payload_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Landed-file quality per landing day and status, from the validation of every distinct file."""
    files = payloads.distinct_files(tables.read_landed_payloads(spark, folder))
    return payloads.payload_quality(payloads.validate_payloads(files))
