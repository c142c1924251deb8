"""Turn raw state vectors into curated rows.

curate = exact-duplicate removal, NaN -> NULL, callsign trim, ground imputation,
altitude clamp, position filter and extraction stamp.  It is one narrow stage
after a single hash aggregation that removes exactly repeated raw rows (a
snapshot archived twice); the aggregation combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import clamp, nan_to_null, strip_whitespace

ALTITUDE_FLOOR_M = 0.0
ALTITUDE_CEILING_M = 22000.0


def impute_on_ground(value: Column, on_ground: Column) -> Column:
    """A missing reading of a grounded aircraft becomes 0; present readings are kept."""
    return F.when(on_ground & value.isNull(), F.lit(0.0)).otherwise(value)


def require_position(raw: DataFrame) -> DataFrame:
    """Rows missing either coordinate cannot be placed and are dropped."""
    return raw.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def curate(
    raw: DataFrame,
    lo: float = ALTITUDE_FLOOR_M,
    hi: float = ALTITUDE_CEILING_M,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Clean raw state vectors (schema `schemas.RAW`) into curated rows (`schemas.CURATED`).

    Exactly repeated raw rows count once; every other row, including one aircraft
    seen twice in a snapshot, is kept.  `keep` names extra columns (such as the
    landing file) that pass through and take part in the duplicate check.
    """
    return curate_rows(require_position(raw.select(*schemas.RAW_COLUMNS, *keep)).distinct(), lo, hi, keep)


def curate_rows(
    raw: DataFrame,
    lo: float = ALTITUDE_FLOOR_M,
    hi: float = ALTITUDE_CEILING_M,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The row-by-row part of curate, without duplicate removal (for streams)."""
    rows = require_position(raw)
    on_ground = F.col("on_ground")
    altitude = impute_on_ground(nan_to_null(F.col("baro_altitude")), on_ground)
    velocity = impute_on_ground(nan_to_null(F.col("velocity")), on_ground)
    return rows.select(
        "icao24",
        strip_whitespace(F.col("callsign")).alias("callsign"),
        "origin_country",
        "time_position",
        "last_contact",
        "longitude",
        "latitude",
        clamp(altitude, lo, hi).alias("baro_altitude"),
        "on_ground",
        velocity.alias("velocity"),
        "true_track",
        "spi",
        "position_source",
        F.timestamp_seconds("snapshot_time").alias("extracted_at"),
        *keep,
    )


def newest_position_time(raw: DataFrame) -> Column:
    """Largest time_position over the rows curate would keep, as a scalar subquery.

    Removing exact duplicates cannot change a maximum, so this reads only three
    columns of the raw rows and skips the de-duplication shuffle.
    """
    return require_position(raw).agg(F.max("time_position")).scalar()


# DuckDB SQL for the curated rows, over a view named state_vectors; the
# other DuckDB statements of the same results build on it as a common table expression.
CURATED_CTE = """
with distinct_raw as (
    select distinct * from state_vectors
    where longitude is not null and latitude is not null
),
readings as (
    select *,
        case when isnan(baro_altitude) then null else baro_altitude end as alt0,
        case when isnan(velocity) then null else velocity end as vel0
    from distinct_raw
),
imputed as (
    select *,
        case when on_ground and alt0 is null then 0.0 else alt0 end as alt1,
        case when on_ground and vel0 is null then 0.0 else vel0 end as vel1
    from readings
),
curated as (
    select
        icao24,
        trim(callsign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) as callsign,
        origin_country, time_position, last_contact, longitude, latitude,
        case when alt1 < 0 then 0.0 when alt1 > 22000 then 22000.0 else alt1 end as baro_altitude,
        on_ground,
        vel1 as velocity,
        true_track, spi, position_source,
        make_timestamp(snapshot_time * 1000000) as extracted_at
    from imputed
)
"""

CURATE_FLIGHTS_SQL = CURATED_CTE + "select * from curated"
