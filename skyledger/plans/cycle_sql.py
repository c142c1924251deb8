"""DuckDB SQL stating what the refresh cycle and the landing stream produce.

Built from the statements beside each step: the decoded landed files stand in
for (or are added to) the raw archive, and curation, staging and the marts
follow as usual.
"""

from __future__ import annotations

from skyledger.operators.alerts import ALERT_LEVEL_SQL
from skyledger.operators.cleaning import CURATED_CTE
from skyledger.operators.tracks import POINTS_CTE
from skyledger.sources.payloads import DECODE_STATES_SQL, INGEST_PAYLOADS_SQL, VALIDATE_PAYLOADS_SQL


def curated_over(raw_sql: str) -> str:
    """The curated-rows CTEs over the rows of `raw_sql` instead of state_vectors."""
    body = CURATED_CTE.replace("\nwith distinct_raw as", "\ndistinct_raw as", 1)
    body = body.replace("select distinct * from state_vectors", "select distinct * from raw_source", 1)
    return f"with raw_source as ({raw_sql}),\n{body}"


STREAM_CURATED_SQL = curated_over(DECODE_STATES_SQL) + "select * from curated"

_STAGED = """,
staged as (
    select *, velocity * 3.6 as velocity_kmh,
        coalesce(time_position = (select max(time_position) from curated), false) as is_latest
    from curated
)
"""

_ARCHIVE_CURATED = curated_over("select * from state_vectors")
_STREAM_CURATED = STREAM_CURATED_SQL

STREAM_MARTS_SQL = f"""
with archive_curated as ({_ARCHIVE_CURATED} select * from curated),
streamed_curated as ({_STREAM_CURATED}),
curated as (select * from archive_curated union all select * from streamed_curated){_STAGED}
select origin_country, on_ground, is_latest, count(*) as num_flights,
    count(*) over (partition by origin_country) as country_total_weight
from staged
group by origin_country, on_ground, is_latest
order by country_total_weight desc nulls last, origin_country asc nulls last,
    on_ground desc nulls last, is_latest asc nulls last
"""

_ALL_RAW = "select * from state_vectors union all (" + INGEST_PAYLOADS_SQL + ")"
_TRACKS_AFTER = (
    POINTS_CTE.replace("\nwith distinct_raw as", "\ndistinct_raw as", 1)
    .replace("select distinct * from state_vectors", "select distinct * from raw_source", 1)
)

REFRESH_CYCLE_SQL = f"""
with raw_source as ({_ALL_RAW}),
{_TRACKS_AFTER.lstrip()},
validated as ({VALIDATE_PAYLOADS_SQL}),
bad as (
    select file_name from validated
    where status <> 'ok' and (status = 'unparseable' or snapshot_time is null
        or snapshot_time not in (select snapshot_time from state_vectors where snapshot_time is not null))
),
airborne as (select * from staged where on_ground = false),
traffic as (select distinct origin_country, on_ground, is_latest from staged),
buckets as (select distinct floor(baro_altitude / 2000) from staged where baro_altitude is not null)
select * from (
    select 'raw' as table_name, (select count(*) from raw_source) as row_count
    union all select 'quarantine', (select count(*) from bad)
    union all select 'curated', (select count(*) from curated)
    union all select 'staged', (select count(*) from staged)
    union all select 'flight_alerts', (select count(*) from airborne)
    union all select 'country_traffic', (select count(*) from traffic)
    union all select 'altitude_buckets', (select count(*) from buckets)
    union all select 'tracks', (select count(*) from tracks)
)
"""

# The tables after one refresh: staged rows and trajectory points.
REFRESHED_CTE = f"with raw_source as ({_ALL_RAW}),\n{_TRACKS_AFTER.lstrip()}"

CHECK_MODELS_SQL = REFRESHED_CTE + """
select 'tracks' as model, 'key_not_null' as test, (select count(*) from tracks where track_id is null) as failures
union all select 'tracks', 'key_unique', (select count(*) from tracks where track_id in (
    select track_id from tracks where track_id is not null group by track_id having count(*) > 1))
union all select 'staged', 'position_not_null', (select count(*) from staged where longitude is null or latitude is null)
union all select 'staged', 'altitude_range', (select count(*) from staged where baro_altitude < 0 or baro_altitude > 22000)
union all select 'staged', 'grounded_is_zero', (select count(*) from staged where on_ground and (baro_altitude <> 0 or velocity <> 0))
union all select 'flight_alerts', 'row_count', 0
union all select 'flight_alerts', 'latest_count', 0
union all select 'country_traffic', 'total', 0
union all select 'altitude_buckets', 'total', 0
"""

LIVE_BOARD_SQL = REFRESHED_CTE + f""",
live as (select *, {ALERT_LEVEL_SQL} from staged where is_latest),
ranked as (
    select origin_country, count(*) as n, row_number() over (order by count(*) desc, origin_country) as place
    from live where origin_country is not null group by origin_country
),
bands as (select cast(range as int) as k from range(16))
select 'figures' as panel, 1 as position, null as callsign, 'active' as label, cast(count(*) as double) as value from live
union all select 'figures', 2, null, 'airborne', count(*) from live where on_ground = false
union all select 'figures', 3, null, 'on_ground', count(*) from live where on_ground = true
union all select 'figures', 4, null, 'mean_kmh', case when count(*) = 0 then 0 else round(avg(velocity_kmh) filter (where on_ground = false), 1) end from live
union all select 'figures', 5, null, 'last_position_at', max(time_position) from live
union all select 'countries', place, null, origin_country, n from ranked where place <= 10
union all select 'altitude', 16 - k, null, (k * 1000) || 'm - ' || (k * 1000 + 1000) || 'm',
    (select count(*) from live where floor(baro_altitude / 1000) = k) from bands
union all select 'alerts', null, callsign, alert_level, velocity_kmh from live where on_ground = false and alert_level <> 'Normal'
"""

PAYLOAD_QUALITY_SQL = f"""
with validated as ({VALIDATE_PAYLOADS_SQL}),
per_status as (
    select cast(received_at at time zone 'UTC' as date) as landing_date, status, count(*) as files,
        cast(sum(n_states) as bigint) as states, cast(sum(n_short) as bigint) as short_states
    from validated group by 1, 2
)
select landing_date, status, files, states, short_states,
    files / sum(files) over (partition by landing_date) as share
from per_status order by landing_date, status
"""

STREAM_ALERTS_SQL = curated_over(DECODE_STATES_SQL) + f""",
airborne as (select *, velocity * 3.6 as velocity_kmh from curated where on_ground = false),
labelled as (
    select icao24, callsign, origin_country, extracted_at, velocity_kmh, baro_altitude,
        {ALERT_LEVEL_SQL}
    from airborne
)
select * from labelled where alert_level <> 'Normal'
"""

SQL_VIEWS_SQL = REFRESHED_CTE + """,
alerts as (select * from staged where on_ground = false)
select * from (
    select 'current_flights' as view_name, (select count(*) from staged where is_latest) as row_count
    union all select 'curated_flights', (select count(*) from curated)
    union all select 'fct_altitude_buckets',
        (select count(distinct floor(baro_altitude / 2000)) from staged where baro_altitude is not null)
    union all select 'fct_country_traffic',
        (select count(*) from (select distinct origin_country, on_ground, is_latest from staged))
    union all select 'fct_flight_alerts', (select count(*) from alerts)
    union all select 'fct_flight_tracks', (select count(*) from tracks)
    union all select 'landed_payloads', (select count(*) from landed_payloads)
    union all select 'state_vectors', (select count(*) from state_vectors)
    union all select 'stg_flights', (select count(*) from staged)
    union all select 'track_history', (select count(*) from track_history)
    union all select 'track_requests', (select count(*) from track_requests)
)
"""

_DECODED_WITH_LINEAGE = DECODE_STATES_SQL.replace(
    "from (select snapshot_time, unnest(", "from (select file_name, received_at, snapshot_time, unnest(", 1
).replace("snapshot_time\nfrom (select file_name", "snapshot_time, file_name, received_at\nfrom (select file_name", 1)

STREAM_TRACKS_SQL = curated_over(_DECODED_WITH_LINEAGE).replace(
    "make_timestamp(snapshot_time * 1000000) as extracted_at\n    from imputed",
    "make_timestamp(snapshot_time * 1000000) as extracted_at, received_at, file_name\n    from imputed",
    1,
) + """,
keyed as (
    select icao24 || '_' || cast(time_position as varchar) as track_id, *, velocity * 3.6 as velocity_kmh
    from curated where callsign is not null and time_position is not null
)
select track_id, icao24, callsign, origin_country, latitude, longitude, baro_altitude, velocity_kmh, time_position
from (
    select *, row_number() over (
        partition by track_id
        order by received_at asc nulls last, file_name asc nulls last, extracted_at asc nulls last,
            callsign asc nulls last, origin_country asc nulls last, latitude asc nulls last,
            longitude asc nulls last, baro_altitude asc nulls last, velocity_kmh asc nulls last) as rn
    from keyed
) where rn = 1
    and track_id not in (select track_id from track_history where track_id is not null)
"""
