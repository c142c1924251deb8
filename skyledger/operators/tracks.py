"""Trajectory points, the keyed anti-join against stored points, and per-callsign views.

A track is keyed by callsign: every aircraft and day sharing a callsign is one
track.  The per-callsign aggregates run as one grouped pass over all callsigns
(partial aggregation on the map side); filtering to one callsign first gives
the single-track answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import track_key

# Width of the time slices a path is assembled from (see track_paths).
PATH_SLICE_SECONDS = 3600


def track_points(
    staged: DataFrame, first_by: tuple[str, ...] = (), partition_by: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    """One trajectory point per (aircraft, position second) from staged rows with a callsign.

    The row kept per key is the earliest extracted_at, then the smallest by
    (callsign, origin_country, latitude, longitude, baro_altitude, velocity_kmh),
    NULLs last.  `first_by` names columns that take precedence over that order
    (a stream orders by landing time and file first).  `partition_by` names
    columns that split the rule into independent groups (one point per key per
    snapshot, say) and are kept in the output, as are the `keep` columns.  A NULL
    time_position gives no key and no point.
    """
    keyed = staged.filter(F.col("callsign").isNotNull() & F.col("time_position").isNotNull()).withColumn(
        "track_id", track_key(F.col("icao24"), F.col("time_position"))
    )
    first = Window.partitionBy(*partition_by, "track_id").orderBy(
        *[F.asc_nulls_last(c) for c in first_by],
        F.asc_nulls_last("extracted_at"),
        *[
            F.asc_nulls_last(c)
            for c in ("callsign", "origin_country", "latitude", "longitude", "baro_altitude", "velocity_kmh")
        ],
    )
    return (
        keyed.withColumn("_rank", F.row_number().over(first))
        .filter(F.col("_rank") == 1)
        .select(*schemas.TRACK_COLUMNS, *[c for c in (*partition_by, *keep) if c not in schemas.TRACK_COLUMNS])
    )


def stored_keys(tracks: DataFrame) -> DataFrame:
    """The non-NULL keys of a stored trajectory table; NULL keys block nothing."""
    return tracks.select("track_id").filter(F.col("track_id").isNotNull())


def new_track_points(points: DataFrame, stored: DataFrame) -> DataFrame:
    """Points whose key is not stored yet, compared as exact text (an equi anti-join)."""
    return points.join(stored_keys(stored), "track_id", "left_anti")


def with_new_points(stored: DataFrame, points: DataFrame) -> DataFrame:
    """The trajectory table after an append: stored rows unchanged plus the new points."""
    return stored.select(*schemas.TRACK_COLUMNS).unionByName(
        new_track_points(points, stored).select(*schemas.TRACK_COLUMNS)
    )


def _named(tracks: DataFrame) -> DataFrame:
    """Rows of real callsigns; '' (a blank callsign) never names a track."""
    return tracks.filter(F.col("callsign").isNotNull() & (F.col("callsign") != F.lit("")))


def point_order() -> Column:
    """Order of the points of a track, as one comparable struct.

    time_position ascending with NULLs last, then icao24, longitude, latitude;
    the remaining columns only make ties between different rows deterministic.
    """
    return F.struct(
        F.col("time_position").isNull(),
        F.col("time_position"),
        F.col("icao24"),
        F.col("longitude"),
        F.col("latitude"),
        F.col("baro_altitude").isNull(),
        F.col("baro_altitude"),
        F.col("velocity_kmh").isNull(),
        F.col("velocity_kmh"),
        F.col("origin_country").isNull(),
        F.col("origin_country"),
        F.col("track_id").isNull(),
        F.col("track_id"),
    )


def selected_callsign(argument: str | Column) -> Column:
    """A typed lookup as matched against stored callsigns: upper-cased, not trimmed."""
    arg = F.lit(argument) if isinstance(argument, str) else argument
    return F.upper(arg)


def trajectory(tracks: DataFrame, callsign: str | Column) -> DataFrame:
    """All stored points of one callsign, oldest first; an empty argument selects nothing."""
    wanted = selected_callsign(callsign)
    return (
        tracks.filter((F.col("callsign") == wanted) & (wanted != F.lit("")))
        .select("icao24", "latitude", "longitude", "baro_altitude", "velocity_kmh", "origin_country", "time_position")
        .orderBy(F.asc_nulls_last("time_position"), F.asc_nulls_last("icao24"))
    )


def _last_points(tracks: DataFrame, *figures: Column) -> DataFrame:
    """Each callsign's last point, with `figures` over all its points.

    One hash aggregation finds the figures and the last time; only the points of that time
    are then put in order.  A NULL time comes last, so it counts as the largest number.
    """
    timed = _named(tracks).withColumn("_time", F.coalesce("time_position", F.lit(2**63 - 1)))
    newest = timed.groupBy("callsign").agg(F.max("_time").alias("_time"), *figures)
    last = Window.partitionBy("callsign").orderBy(point_order().desc())
    ranked = timed.join(newest, ["callsign", "_time"]).withColumn("_rank", F.row_number().over(last))
    return ranked.filter(F.col("_rank") == 1).drop("_rank", "_time")


def track_profile(tracks: DataFrame) -> DataFrame:
    """Per callsign: points, last point's altitude and speed, centre."""
    return _last_points(
        tracks,
        F.count(F.lit(1)).alias("points"),
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
    ).select(
        "callsign",
        "points",
        F.col("baro_altitude").try_cast("bigint").alias("last_altitude"),
        F.round(F.col("velocity_kmh"), 1).alias("last_speed_kmh"),
        "center_latitude",
        "center_longitude",
    )


def track_summary(tracks: DataFrame) -> DataFrame:
    """Per callsign: point count, last altitude truncated to metres, last speed to 1 decimal."""
    return track_profile(tracks).select("callsign", "points", "last_altitude", "last_speed_kmh")


def track_center(tracks: DataFrame) -> DataFrame:
    """Per callsign: plain mean latitude and longitude of its points."""
    return (
        _named(tracks)
        .groupBy("callsign")
        .agg(F.avg("latitude").alias("center_latitude"), F.avg("longitude").alias("center_longitude"))
    )


def track_paths(tracks: DataFrame, slice_seconds: int = PATH_SLICE_SECONDS) -> DataFrame:
    """Per callsign: the [longitude, latitude] polyline of all its points, in point order.

    Assembled in two grouped steps so that sorting is spread out: points are
    first sorted within (callsign, time slice) groups in parallel, then each
    callsign's slices are concatenated in slice order.  A slice is a contiguous
    range of the leading sort key, so the concatenation is in point order; NULL
    times form the last slice.
    """
    slice_no = F.floor(F.col("time_position") / slice_seconds)
    pieces = (
        _named(tracks)
        .select(
            "callsign",
            slice_no.alias("_slice"),
            F.struct(point_order().alias("k"), F.array("longitude", "latitude").alias("p")).alias("_pt"),
        )
        .groupBy("callsign", "_slice")
        .agg(F.array_sort(F.collect_list("_pt")).alias("_pts"))
        .select(
            "callsign",
            F.struct(
                F.col("_slice").isNull().alias("n"),
                F.col("_slice").alias("s"),
                F.transform("_pts", lambda x: x["p"]).alias("path"),
            ).alias("_piece"),
        )
    )
    return pieces.groupBy("callsign").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list("_piece")), lambda x: x["path"])).alias("path")
    )


def track_last_position(tracks: DataFrame) -> DataFrame:
    """Per callsign: its newest point, the whole row, even when some values are NULL."""
    return _last_points(tracks).select("callsign", *[c for c in schemas.TRACK_COLUMNS if c != "callsign"])


def track_key_audit(stored: DataFrame) -> DataFrame:
    """Stored rows whose key is NULL, in float form, inconsistent with its row, or repeated.

    issue is the first that holds: null_key, float_key, mismatch, repeated_key.
    NULL keys are labelled on their own branch, so they never meet in one join
    partition; repeated keys come from a map-side-combined count, and the join
    back to the rows only meets keys stored more than once.
    """
    rows = stored.select("track_id", "icao24", "time_position")
    null_keys = rows.filter(F.col("track_id").isNull()).withColumn("issue", F.lit("null_key"))
    keyed = rows.filter(F.col("track_id").isNotNull())
    repeated = (
        keyed.groupBy("track_id").agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1)
    )
    expected = track_key(F.col("icao24"), F.col("time_position"))
    issue = (
        F.when(F.substring_index(F.col("track_id"), "_", -1).endswith(".0"), F.lit("float_key"))
        .when(expected.isNull() | (F.col("track_id") != expected), F.lit("mismatch"))
        .when(F.col("_copies").isNotNull(), F.lit("repeated_key"))
    )
    labelled = (
        keyed.join(repeated, "track_id", "left")
        .withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select("track_id", "icao24", "time_position", "issue")
    )
    return null_keys.unionByName(labelled)


def _points_cte() -> str:
    from skyledger.operators.staging import STAGED_CTE

    return STAGED_CTE + """,
keyed as (
    select icao24 || '_' || cast(time_position as varchar) as track_id, *
    from staged where callsign is not null and time_position is not null
),
points as (
    select track_id, icao24, callsign, origin_country, latitude, longitude, baro_altitude,
        velocity_kmh, time_position
    from (
        select *, row_number() over (
            partition by track_id
            order by extracted_at asc nulls last, callsign asc nulls last, origin_country asc nulls last,
                latitude asc nulls last, longitude asc nulls last, baro_altitude asc nulls last,
                velocity_kmh asc nulls last) as rn
        from keyed
    ) where rn = 1
),
new_points as (
    select * from points
    where track_id not in (select track_id from track_history where track_id is not null)
),
tracks as (
    select * from track_history union all select * from new_points
),
named as (select * from tracks where callsign <> '')
"""


# DuckDB SQL stating the results of trajectory points, the append, and per-callsign views.
POINTS_CTE = _points_cte()
TRACK_POINTS_SQL = POINTS_CTE + "select * from points"
NEW_TRACK_POINTS_SQL = POINTS_CTE + "select * from new_points"
_LAST = """arg_max_null({value}, struct_pack(
        n := time_position is null, t := time_position, i := icao24, lo := longitude, la := latitude,
        an := baro_altitude is null, a := baro_altitude, vn := velocity_kmh is null, v := velocity_kmh,
        cn := origin_country is null, c := origin_country, kn := track_id is null, k := track_id))"""
TRACK_SUMMARY_SQL = POINTS_CTE + f"""
select callsign, count(*) as points,
    cast(trunc({_LAST.format(value="baro_altitude")}) as bigint) as last_altitude,
    round({_LAST.format(value="velocity_kmh")}, 1) as last_speed_kmh
from named group by callsign
"""
TRACK_CENTER_SQL = POINTS_CTE + """
select callsign, avg(latitude) as center_latitude, avg(longitude) as center_longitude
from named group by callsign
"""
TRACK_LAST_POSITION_SQL = POINTS_CTE + f"""
select callsign, unnest(last) from (
    select callsign, {_LAST.format(value="struct_pack(track_id, icao24, origin_country, latitude, longitude, baro_altitude, velocity_kmh, time_position)")} as last
    from named group by callsign
)
"""
TRACK_PATHS_SQL = POINTS_CTE + """
select callsign, list([longitude, latitude] order by time_position asc nulls last, icao24, longitude, latitude,
    baro_altitude asc nulls last, velocity_kmh asc nulls last, origin_country asc nulls last, track_id asc nulls last) as path
from named group by callsign
"""
TRAJECTORY_SQL = POINTS_CTE + """,
busiest as (
    select callsign from named group by callsign order by count(*) desc, callsign asc limit 1
)
select icao24, latitude, longitude, baro_altitude, velocity_kmh, origin_country, time_position
from tracks where callsign = (select callsign from busiest)
order by time_position asc nulls last, icao24 asc nulls last
"""
TRACK_KEY_AUDIT_SQL = """
select track_id, icao24, time_position,
    case
        when track_id is null then 'null_key'
        when ends_with(string_split(track_id, '_')[-1], '.0') then 'float_key'
        when icao24 || '_' || cast(time_position as varchar) is null
            or track_id <> icao24 || '_' || cast(time_position as varchar) then 'mismatch'
        when count(*) over (partition by track_id) > 1 then 'repeated_key'
    end as issue
from track_history
qualify issue is not null
"""
