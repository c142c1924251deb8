"""A small hand-built archive: two snapshots covering the cleaning, alert and track edge cases."""

from __future__ import annotations

from skyledger import schemas

T1 = 1704067200  # 2024-01-01 00:00 UTC
T2 = T1 + 600
BLANK = " " * 8


def _pad(cs):
    return None if cs is None else cs.ljust(8)


# (snapshot, icao24, callsign, country, time_position, lon, lat, altitude, on_ground, velocity)
GOLDEN = [
    (T1, "a00001", "IBE1", "Spain", T1, -3.5, 40.5, 10000.0, False, 250.0),
    (T1, "a00002", "AFR2", "France", T1, 2.5, 49.0, None, True, None),
    (T1, "a00003", "DLH3", "Germany", T1, 8.5, 50.0, 400.0, False, 150.0),
    (T1, "a00004", "IBE4", "Spain", T1, None, 41.0, 9000.0, False, 200.0),
    (T2, "a00001", "IBE1", "Spain", T2, -2.5, 41.5, 13000.5, False, 250.0),
    (T2, "a00002", "AFR2", "France", T2, 2.5, 49.0, -30.0, True, 5.0),
    (T2, "a00003", "DLH3", "Germany", T1, 8.5, 50.0, 450.0, False, 125.0),
    (T2, "a00005", None, "Spain", T2, 0.0, 40.0, 25000.0, False, 450.0),
    (T2, "a00006", BLANK, None, T2, 1.0, 42.0, None, False, 350.0),
    (T2, "a00007", "BAW7", "United Kingdom", T2 - 1, -0.5, 51.5, 13000.0, False, None),
    (T2, "a00008", "IBE8", "Spain", None, -4.0, 40.0, 2000.0, False, 100.0),
]


def raw_rows(rows=GOLDEN):
    out = []
    for snap, icao, cs, country, tp, lon, lat, alt, ground, vel in rows:
        out.append((
            icao, _pad(cs) if cs != BLANK else BLANK, country, tp, snap, lon, lat, alt, ground, vel,
            90.0, 0.0, None, None if alt is None else alt + 50, "0123", False, 0, snap,
        ))
    return out


def raw_frame(spark, rows=GOLDEN):
    return spark.createDataFrame(raw_rows(rows), schemas.RAW)
