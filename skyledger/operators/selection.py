"""Answer every dashboard request at once.

A request selects countries (an empty or NULL list means no filter) and may
type a callsign.  Rather than filtering the live rows once per request, the
live rows are pre-aggregated per country, and each request is joined to the
aggregates of the countries it names, or to one all-countries aggregate when
it names none.  The join is an equi-join on (selects_all, country); its size
is bounded by the number of (request, named country) pairs, whatever the
number of live rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.alerts import NORMAL_LABEL, alert_level
from skyledger.operators.serving import DEFAULT_CENTER, PROFILE_BANDS, PROFILE_WIDTH_M, band_label
from skyledger.functions import band
from skyledger.operators.tracks import selected_callsign, track_profile


# Requests answered by one task where an answer lists rows.
REQUESTS_PER_PART = 2000


def selection_keys(requests: DataFrame) -> DataFrame:
    """(request_id, all, country) rows: one per distinct named country, or one with all=true.

    NULL entries name no country; a list holding only NULLs selects nothing.
    """
    chosen = requests.select(
        "request_id",
        F.array_distinct(F.coalesce(F.col("countries"), F.array().cast("array<string>"))).alias("_c"),
    )
    named = (
        chosen.filter(F.size("_c") > 0)
        .select("request_id", F.lit(False).alias("all"), F.explode("_c").alias("country"))
        .filter(F.col("country").isNotNull())
    )
    everything = chosen.filter(F.size("_c") == 0).select(
        "request_id", F.lit(True).alias("all"), F.lit(None).cast("string").alias("country")
    )
    return named.unionByName(everything)


def _keyed(per_country: DataFrame, totals: DataFrame) -> DataFrame:
    """Per-country rows keyed (false, country) plus all-country rows keyed (true, NULL).

    A NULL country is reachable only through the all-countries key, since an
    exact-match filter never keeps it.
    """
    measures = [c for c in per_country.columns if c != "origin_country"]
    by_country = per_country.filter(F.col("origin_country").isNotNull()).select(
        F.lit(False).alias("all"), F.col("origin_country").alias("country"), *measures
    )
    overall = totals.select(F.lit(True).alias("all"), F.lit(None).cast("string").alias("country"), *measures)
    return by_country.unionByName(overall)


def _join_selection(keys: DataFrame, keyed: DataFrame) -> DataFrame:
    cond = (keys["all"] == keyed["all"]) & keys["country"].eqNullSafe(keyed["country"])
    return keys.join(keyed, cond, "inner").drop(keyed["all"]).drop(keyed["country"])


def dashboard_by_selection(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Per request: live counts, mean airborne km/h, map centre and active alert count."""
    air = F.col("on_ground") == F.lit(False)
    air_kmh = F.when(air, F.col("velocity_kmh"))
    is_alert = air & (alert_level() != F.lit(NORMAL_LABEL))
    measures = [
        F.count(F.lit(1)).alias("active"),
        F.count_if(air).alias("airborne"),
        F.count_if(F.col("on_ground") == F.lit(True)).alias("on_ground"),
        F.sum(air_kmh).alias("kmh_sum"),
        F.count(air_kmh).alias("kmh_n"),
        F.sum("latitude").alias("lat_sum"),
        F.sum("longitude").alias("lon_sum"),
        F.count_if(is_alert).alias("active_alerts"),
    ]
    per_country = current.groupBy("origin_country").agg(*measures)
    names = ["active", "airborne", "on_ground", "kmh_sum", "kmh_n", "lat_sum", "lon_sum", "active_alerts"]
    totals = per_country.agg(*[F.sum(n).alias(n) for n in names])
    joined = _join_selection(selection_keys(requests), _keyed(per_country, totals))
    sums = joined.groupBy("request_id").agg(*[F.sum(n).alias(n) for n in names])
    active = F.coalesce(F.col("active"), F.lit(0))
    none = active == 0
    return (
        requests.select("request_id")
        .join(sums, "request_id", "left")
        .select(
            "request_id",
            active.cast("bigint").alias("active"),
            F.coalesce(F.col("airborne"), F.lit(0)).cast("bigint").alias("airborne"),
            F.coalesce(F.col("on_ground"), F.lit(0)).cast("bigint").alias("on_ground"),
            F.when(none, F.lit(0.0))
            .when(F.col("kmh_n") > 0, F.round(F.col("kmh_sum") / F.col("kmh_n"), 1))
            .alias("mean_kmh"),
            F.when(none, F.lit(DEFAULT_CENTER[0])).otherwise(F.col("lat_sum") / active).alias("center_latitude"),
            F.when(none, F.lit(DEFAULT_CENTER[1])).otherwise(F.col("lon_sum") / active).alias("center_longitude"),
            F.coalesce(F.col("active_alerts"), F.lit(0)).cast("bigint").alias("active_alerts"),
        )
    )


def active_alerts_by_selection(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per request: every active alert row under its selection, repeated rows kept.

    About half of all requests name no country and share one key, and each gets every alert.  So the
    requests are dealt out evenly, in as many parts as their number asks for, and the active
    alerts, far fewer than the answers, are sent to all of them.
    """
    live = alerts.filter(F.col("is_latest") & (F.col("alert_level") != F.lit(NORMAL_LABEL))).select(
        "callsign", "origin_country", "alert_level", "velocity_kmh"
    )
    keyed = live.filter(F.col("origin_country").isNotNull()).select(
        F.lit(False).alias("all"), F.col("origin_country").alias("country"), "*"
    ).unionByName(live.select(F.lit(True).alias("all"), F.lit(None).cast("string").alias("country"), "*"))
    parts = math.ceil(requests.count() / REQUESTS_PER_PART) or 1
    return _join_selection(selection_keys(requests).repartition(parts, "request_id", "country"), F.broadcast(keyed)).select(
        "request_id", "callsign", "origin_country", "alert_level", "velocity_kmh"
    )


def altitude_profile_by_selection(
    requests: DataFrame, current: DataFrame, width: int = PROFILE_WIDTH_M, bands: int = PROFILE_BANDS
) -> DataFrame:
    """Per request: the fixed-band live altitude chart under its selection, zeros included."""
    shown = current.filter(F.col("baro_altitude").isNotNull()).withColumn(
        "alt_low", band(F.col("baro_altitude"), width)
    ).filter((F.col("alt_low") >= 0) & (F.col("alt_low") < bands * width))
    per_country = shown.groupBy("origin_country", "alt_low").agg(F.count(F.lit(1)).alias("aircraft"))
    totals = per_country.groupBy("alt_low").agg(F.sum("aircraft").alias("aircraft"))
    joined = _join_selection(selection_keys(requests), _keyed(per_country, totals))
    counts = joined.groupBy("request_id", "alt_low").agg(F.sum("aircraft").alias("aircraft"))
    grid = requests.select(
        "request_id", F.explode(F.sequence(F.lit(0), F.lit((bands - 1) * width), F.lit(width))).alias("alt_low")
    ).withColumn("alt_low", F.col("alt_low").cast("bigint"))
    return (
        grid.join(counts, ["request_id", "alt_low"], "left")
        .select(
            "request_id",
            "alt_low",
            band_label(width).alias("band_label"),
            F.coalesce(F.col("aircraft"), F.lit(0)).cast("bigint").alias("aircraft"),
        )
        .orderBy("request_id", F.desc("alt_low"))
    )


def top_countries_by_selection(requests: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    """Per request: the k current countries with the most rows under its selection, ranked."""
    counts = (
        current.filter(F.col("origin_country").isNotNull())
        .groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    order = [F.desc("flights"), F.asc("origin_country")]
    overall_top = counts.orderBy(*order).limit(k)
    keyed = counts.select(F.lit(False).alias("all"), F.col("origin_country").alias("country"), "*").unionByName(
        overall_top.select(F.lit(True).alias("all"), F.lit(None).cast("string").alias("country"), "*")
    )
    ranked = _join_selection(selection_keys(requests), keyed).withColumn(
        "rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "origin_country", F.col("flights").cast("bigint")
    ).orderBy("request_id", "rank")


def _lookup_keys(requests: DataFrame) -> DataFrame:
    wanted: Column = selected_callsign(F.col("callsign_input"))
    return requests.select("request_id", wanted.alias("_wanted")).filter(
        F.col("_wanted").isNotNull() & (F.col("_wanted") != F.lit(""))
    )


def trajectory_lookups(requests: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per request: the trajectory points its typed callsign selects."""
    keys = _lookup_keys(requests)
    return keys.join(tracks, keys["_wanted"] == tracks["callsign"], "inner").select(
        "request_id", "icao24", "latitude", "longitude", "baro_altitude", "velocity_kmh", "origin_country",
        "time_position",
    )


def track_summary_lookups(requests: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per request matching a stored callsign: that track's summary and centre.

    Only the requested callsigns are aggregated: the stored points are first
    semi-joined with the distinct typed callsigns.
    """
    keys = _lookup_keys(requests)
    wanted = keys.select(F.col("_wanted").alias("callsign")).distinct()
    profile = track_profile(tracks.join(wanted, "callsign", "left_semi"))
    return keys.join(profile, keys["_wanted"] == profile["callsign"], "inner").select(
        "request_id", "callsign", "points", "last_altitude", "last_speed_kmh", "center_latitude",
        "center_longitude",
    )


def _sql(body: str) -> str:
    from skyledger.operators.tracks import POINTS_CTE

    return POINTS_CTE + """,
current_rows as (select * from staged where is_latest),
live_alerts as (select * from alerts where is_latest and alert_level <> 'Normal'),
selections as (
    select request_id, coalesce(countries, []) as countries, len(coalesce(countries, [])) = 0 as selects_all
    from track_requests
),
selected as (
    select s.request_id, c.* from selections s join current_rows c
        on s.selects_all or list_contains(s.countries, c.origin_country)
),
lookups as (
    select request_id, upper(callsign_input) as wanted from track_requests
    where callsign_input is not null and callsign_input <> ''
)
""".replace("current_rows as", ALERTS_PART + ",\ncurrent_rows as", 1) + body


ALERTS_PART = """alerts as (
    select callsign, origin_country, velocity_kmh, baro_altitude, is_latest,
        case
            when velocity_kmh > 1500
                then 'Posible Error de sensor ' || printf('%.1f', round(velocity_kmh, 1)) || ' km/h'
            when velocity_kmh > 1200
                then 'Velocidad inusual ' || printf('%.1f', round(velocity_kmh, 1)) || ' km/h'
            when baro_altitude > 13000
                then 'Altitud técnica extrema ' || printf('%.1f', round(baro_altitude, 0)) || ' m'
            when baro_altitude < 500 and velocity_kmh > 450
                then 'Descenso a alta velocidad ' || printf('%.1f', round(baro_altitude, 0)) || ' m - '
                     || printf('%.1f', round(velocity_kmh, 1)) || ' km/h'
            else 'Normal'
        end as alert_level
    from staged where on_ground = false
)"""

# DuckDB SQL stating the results of the per-request answers: each request filters the
# live rows directly, the plain way.
DASHBOARD_BY_SELECTION_SQL = _sql("""
select r.request_id,
    count(x.request_id) as active,
    cast(coalesce(count_if(x.on_ground = false), 0) as bigint) as airborne,
    cast(coalesce(count_if(x.on_ground = true), 0) as bigint) as on_ground,
    case when count(x.request_id) = 0 then 0.0
        else round(avg(case when x.on_ground = false then x.velocity_kmh end), 1) end as mean_kmh,
    case when count(x.request_id) = 0 then 40.0 else avg(x.latitude) end as center_latitude,
    case when count(x.request_id) = 0 then -3.0 else avg(x.longitude) end as center_longitude,
    (select count(*) from live_alerts a, selections s2
        where s2.request_id = r.request_id
        and (s2.selects_all or list_contains(s2.countries, a.origin_country))) as active_alerts
from track_requests r left join selected x on x.request_id = r.request_id
group by r.request_id
""")
ACTIVE_ALERTS_BY_SELECTION_SQL = _sql("""
select s.request_id, a.callsign, a.origin_country, a.alert_level, a.velocity_kmh
from selections s join live_alerts a on s.selects_all or list_contains(s.countries, a.origin_country)
""")
ALTITUDE_PROFILE_BY_SELECTION_SQL = _sql("""
, counts as (
    select request_id, cast(floor(baro_altitude / 1000) * 1000 as bigint) as alt_low, count(*) as aircraft
    from selected where baro_altitude is not null group by 1, 2
)
select r.request_id, b.alt_low,
    cast(b.alt_low as varchar) || 'm - ' || cast(b.alt_low + 1000 as varchar) || 'm' as band_label,
    coalesce(c.aircraft, 0) as aircraft
from track_requests r cross join (select cast(range * 1000 as bigint) as alt_low from range(16)) b
left join counts c on c.request_id = r.request_id and c.alt_low = b.alt_low
order by r.request_id, b.alt_low desc
""")
TOP_COUNTRIES_BY_SELECTION_SQL = _sql("""
select request_id, cast(rank as integer) as rank, origin_country, flights from (
    select request_id, origin_country, count(*) as flights,
        row_number() over (partition by request_id order by count(*) desc, origin_country asc) as rank
    from selected where origin_country is not null group by request_id, origin_country
) where rank <= 10
order by request_id, rank
""")
TRAJECTORY_LOOKUPS_SQL = _sql("""
select l.request_id, t.icao24, t.latitude, t.longitude, t.baro_altitude, t.velocity_kmh,
    t.origin_country, t.time_position
from lookups l join tracks t on t.callsign = l.wanted
""")
TRACK_SUMMARY_LOOKUPS_SQL = _sql("""
, profile as (
    select callsign, count(*) as points,
        cast(trunc(arg_max_null(baro_altitude, struct_pack(n := time_position is null, t := time_position,
            i := icao24, lo := longitude, la := latitude, an := baro_altitude is null, a := baro_altitude,
            vn := velocity_kmh is null, v := velocity_kmh, cn := origin_country is null, c := origin_country,
            kn := track_id is null, k := track_id))) as bigint) as last_altitude,
        round(arg_max_null(velocity_kmh, struct_pack(n := time_position is null, t := time_position,
            i := icao24, lo := longitude, la := latitude, an := baro_altitude is null, a := baro_altitude,
            vn := velocity_kmh is null, v := velocity_kmh, cn := origin_country is null, c := origin_country,
            kn := track_id is null, k := track_id)), 1) as last_speed_kmh,
        avg(latitude) as center_latitude, avg(longitude) as center_longitude
    from named group by callsign
)
select l.request_id, p.callsign, p.points, p.last_altitude, p.last_speed_kmh, p.center_latitude,
    p.center_longitude
from lookups l join profile p on p.callsign = l.wanted
""")
