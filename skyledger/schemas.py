"""Explicit schemas for every table the library reads or writes.

Nothing is inferred: raw JSON and Parquet are always read with these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 positional fields of one state array, in payload order, with their types.
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.ArrayType(T.IntegerType())),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.IntegerType()),
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_FIELDS = STATE_FIELDS + [("snapshot_time", T.LongType())]
RAW = _struct(RAW_FIELDS)
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

CURATED_FIELDS = [
    (n, t)
    for n, t in STATE_FIELDS
    if n not in ("vertical_rate", "sensors", "geo_altitude", "squawk")
] + [("extracted_at", T.TimestampType())]
CURATED = _struct(CURATED_FIELDS)
CURATED_COLUMNS = [n for n, _ in CURATED_FIELDS]

STAGED_FIELDS = CURATED_FIELDS + [("velocity_kmh", T.DoubleType()), ("is_latest", T.BooleanType())]
STAGED = _struct(STAGED_FIELDS)
STAGED_COLUMNS = [n for n, _ in STAGED_FIELDS]

ALERT_FIELDS = [
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("velocity_kmh", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("is_latest", T.BooleanType()),
    ("alert_level", T.StringType()),
]
ALERTS = _struct(ALERT_FIELDS)

COUNTRY_TRAFFIC = _struct([
    ("origin_country", T.StringType()),
    ("on_ground", T.BooleanType()),
    ("is_latest", T.BooleanType()),
    ("num_flights", T.LongType()),
    ("country_total_weight", T.LongType()),
])

ALTITUDE_BUCKETS = _struct([
    ("altitude_range", T.LongType()),
    ("aircraft_count", T.LongType()),
    ("avg_velocity_in_range", T.DoubleType()),
])

GROUND_COUNTS = _struct([
    ("origin_country", T.StringType()),
    ("on_ground", T.BooleanType()),
    ("num_flights", T.LongType()),
])

BUCKET_SUMS = _struct([
    ("altitude_range", T.LongType()),
    ("aircraft_count", T.LongType()),
    ("kmh_sum", T.DoubleType()),
    ("kmh_count", T.LongType()),
])

TRACK_FIELDS = [
    ("track_id", T.StringType()),
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("velocity_kmh", T.DoubleType()),
    ("time_position", T.LongType()),
]
TRACKS = _struct(TRACK_FIELDS)
TRACK_COLUMNS = [n for n, _ in TRACK_FIELDS]

FLIGHT_POINTS = _struct([
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("time_position", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
])

# The newest known position of every aircraft.
POSITIONS = _struct([
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("velocity_kmh", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("extracted_at", T.TimestampType()),
])

LANDED = _struct([
    ("file_name", T.StringType()),
    ("received_at", T.TimestampType()),
    ("body", T.StringType()),
])

REQUESTS = _struct([
    ("request_id", T.LongType()),
    ("requested_at", T.TimestampType()),
    ("callsign_input", T.StringType()),
    ("countries", T.ArrayType(T.StringType())),
])

QUARANTINE = _struct([
    ("file_name", T.StringType()),
    ("received_at", T.TimestampType()),
    ("snapshot_time", T.LongType()),
    ("status", T.StringType()),
])

ALERT_FEED = _struct([
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("extracted_at", T.TimestampType()),
    ("velocity_kmh", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("alert_level", T.StringType()),
])

# The rows of the newest position second, counted by date, country and ground flag.
LATEST = _struct([
    ("time_position", T.LongType()),
    ("snapshot_date", T.DateType()),
    ("origin_country", T.StringType()),
    ("on_ground", T.BooleanType()),
    ("num_flights", T.LongType()),
])

# The live versions of the rewritten tables, with the dates that each one holds.
VERSIONS = _struct([
    ("sequence", T.LongType()),
    ("table_name", T.StringType()),
    ("version", T.StringType()),
    ("dates", T.ArrayType(T.DateType())),
])

TRACK_KEYS = _struct([
    ("track_id", T.StringType()),
])

CYCLE_LOG = _struct([
    ("raw_load", T.StringType()),
])

INGEST_LOG = _struct([
    ("file_name", T.StringType()),
    ("snapshot_time", T.LongType()),
])


def with_fields(schema: T.StructType, extra: list[tuple[str, T.DataType]]) -> T.StructType:
    """The schema plus extra nullable fields (partition columns of a stored table)."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in extra])
