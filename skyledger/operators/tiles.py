"""Traffic per web map tile at every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.staging import STAGED_CTE

MAX_ZOOM = 8
MAX_LATITUDE = 85.0511


def tile_number(share: Column, zoom: int) -> Column:
    """The tile that holds a position, given as its share of the map's width or height."""
    return F.greatest(F.lit(0), F.least(F.lit((1 << zoom) - 1), F.floor(share * (1 << zoom)))).cast("int")


def quadkey(x: Column, y: Column, zoom: int) -> Column:
    """The bits of a tile's column and row in turn: two more for each zoom, after those of the larger tile around it."""
    key = F.lit(0).cast("bigint")
    for bit in range(zoom):
        for c, place in ((x, 2 * bit), (y, 2 * bit + 1)):
            key = key + F.shiftleft(F.shiftright(c, bit).bitwiseAND(F.lit(1)).cast("bigint"), place)
    return key


def shared_zooms(key: Column, other: Column, max_zoom: int) -> Column:
    """At how many zooms, from 0 on, two deepest tiles lie in the same tile; none without the other."""
    same = [(F.shiftright(key, 2 * up) == F.shiftright(other, 2 * up)).cast("int") for up in range(max_zoom + 1)]
    return F.coalesce(sum(same[1:], same[0]), F.lit(0))


def traffic_tiles(staged: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Observations, airborne ones and distinct aircraft per tile, for zooms 0 to `max_zoom`.

    Rows are first counted per aircraft and tile of the deepest zoom, and an aircraft's tiles are put
    in the order of their quadkeys, in which the tiles inside any larger tile follow one another.  So an
    aircraft is new to exactly those of a tile's larger tiles that the tile before doesn't share, and
    the other zooms are added up from counts per deepest tile, however many aircraft there are.
    """
    latitude = F.radians(F.greatest(F.lit(-MAX_LATITUDE), F.least(F.lit(MAX_LATITUDE), F.col("latitude"))))
    height = (1 - F.log(F.tan(latitude) + 1 / F.cos(latitude)) / math.pi) / 2
    placed = staged.filter(~F.isnan("longitude") & ~F.isnan("latitude")).select(
        "icao24", (F.col("on_ground") == F.lit(False)).alias("flying"),
        tile_number((F.col("longitude") + 180) / 360, max_zoom).alias("x"), tile_number(height, max_zoom).alias("y"),
    )
    deepest = placed.groupBy("icao24", "x", "y").agg(F.count(F.lit(1)).alias("n"), F.count_if("flying").alias("flying"))
    key = quadkey(F.col("x"), F.col("y"), max_zoom)
    before = F.lag("key").over(Window.partitionBy("icao24").orderBy("key"))
    ordered = deepest.withColumn("key", key).withColumn("shared", shared_zooms(F.col("key"), before, max_zoom))
    tiles = ordered.groupBy("x", "y", "shared").agg(F.sum("n").alias("n"), F.sum("flying").alias("flying"), F.count("icao24").alias("aircraft"))
    zooms = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = [F.expr(f"shiftright({c}, {max_zoom} - zoom)").alias(c) for c in ("x", "y")]
    new = F.when(F.col("zoom") >= F.col("shared"), F.col("aircraft")).otherwise(0).alias("aircraft")
    return zooms.select("zoom", *up, "n", "flying", new).groupBy("zoom", "x", "y").agg(
        F.sum("n").alias("observations"), F.sum("flying").alias("airborne"), F.sum("aircraft").alias("aircraft")
    )


# DuckDB SQL stating the same counts, each zoom from the rows themselves.
TRAFFIC_TILES_SQL = STAGED_CTE + """,
levels as (select cast(range as int) as zoom from range(9)),
placed as (
    select zoom, icao24, on_ground, radians(greatest(-85.0511, least(85.0511, latitude))) as p,
        cast(greatest(0, least(pow(2, zoom) - 1, floor(pow(2, zoom) * (longitude + 180) / 360))) as int) as x,
        cast(greatest(0, least(pow(2, zoom) - 1, floor(pow(2, zoom) * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2))) as int) as y
    from staged, levels where not isnan(longitude) and not isnan(latitude)
)
select zoom, x, y, count(*) as observations, count(*) filter (where on_ground = false) as airborne, count(distinct icao24) as aircraft
from placed group by zoom, x, y
"""
