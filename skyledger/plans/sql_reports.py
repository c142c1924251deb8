"""Answer SQL reports from the stored tables, one row per cell, so that any set of reports fits one table."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators.alerts import ALERT_LEVEL_SQL
from skyledger.plans.cycle_sql import REFRESHED_CTE
from skyledger.plans.views import register_views, warehouse_views
from skyledger.sources.store import Warehouse

USUAL_REPORTS = {
    "speed_sample": """
        select callsign, origin_country, velocity, velocity * 3.6 as kmh from stg_flights where velocity is not null
        order by callsign nulls last, origin_country nulls last, velocity, kmh limit 5""",
    "top_countries": """
        select origin_country, count(*) as total from stg_flights
        group by origin_country order by total desc, origin_country nulls last limit 5""",
    "alert_sample": """
        select callsign, alert_level from fct_flight_alerts where alert_level <> 'Normal'
        order by callsign nulls last, alert_level limit 5""",
    "altitude_density": """
        select cast(floor(baro_altitude / 5000) * 5000 as bigint) as piso, count(*) as n_aviones
        from stg_flights group by piso order by piso nulls last""",
}

CELLS = "report string, row_number bigint, column_name string, text_value string, number_value double"


def sql_reports(wh: Warehouse, reports: dict[str, str] | None = None) -> DataFrame:
    """Run named SQL statements over the views of `warehouse_views`: report, row_number, column_name, text_value, number_value.

    Numbers are in number_value, all else in text_value.  A report without rows, or one
    that fails, gives one row numbered 0 ('empty', or 'error' with the message); the others still run.
    """
    register_views(wh.spark, warehouse_views(wh))
    answers = [_answer(wh, name, query) for name, query in (USUAL_REPORTS if reports is None else reports).items()]
    return reduce(DataFrame.unionByName, answers, wh.spark.createDataFrame([], CELLS))


def _answer(wh: Warehouse, name: str, query: str) -> DataFrame:
    try:
        result = wh.spark.sql(query)
        types = [f.dataType for f in result.schema]
        numbered = result.toDF(*[f"c{k}" for k in range(len(types))]).withColumn("at", F.monotonically_increasing_id())
        rows = wh.spool(numbered, f"report-{name}")
        # Row ids count up within each partition of the result, and partitions follow its order.
        sizes = sorted(rows.groupBy(F.shiftright("at", 33).alias("part")).count().collect())
    except PySparkException as error:
        return wh.spark.createDataFrame([(name, 0, "error", str(error), None)], CELLS)
    if not sizes:
        return wh.spark.createDataFrame([(name, 0, "empty", None, None)], CELLS)
    offsets, total = [], 0
    for part, count in sizes:
        offsets.append((part, total))
        total += count
    cells = []
    for k, (column, kind) in enumerate(zip(result.columns, types)):
        number, value = isinstance(kind, T.NumericType), F.col(f"c{k}")
        text, amount = (F.lit(None), value) if number else (value, F.lit(None))
        cells.append(F.struct(F.lit(column).alias("column_name"), text.cast("string").alias("text_value"), amount.cast("double").alias("number_value")))
    placed = rows.join(F.broadcast(wh.spark.createDataFrame(offsets, "part bigint, before bigint")), F.shiftright("at", 33) == F.col("part"))
    place = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.select(F.lit(name).alias("report"), place.alias("row_number"), F.explode(F.array(*cells)).alias("cell")).select("report", "row_number", "cell.*")


# DuckDB SQL stating the cells of the usual reports.
SQL_REPORTS_SQL = f"""{REFRESHED_CTE},
speeds as (
    select callsign, origin_country, velocity, velocity * 3.6 as kmh from staged where velocity is not null
    order by callsign nulls last, origin_country nulls last, velocity nulls last, kmh limit 5
),
numbered_speeds as (select *, row_number() over (order by callsign nulls last, origin_country nulls last, velocity nulls last) as n from speeds),
countries as (
    select origin_country, count(*) as total, row_number() over (order by count(*) desc, origin_country nulls last) as n
    from staged group by origin_country qualify n <= 5
),
labelled as (select callsign, {ALERT_LEVEL_SQL} from staged where on_ground = false),
alerts as (
    select *, row_number() over (order by callsign nulls last, alert_level) as n from labelled where alert_level <> 'Normal' qualify n <= 5
),
density as (
    select floor(baro_altitude / 5000) * 5000 as piso, count(*) as total, row_number() over (order by floor(baro_altitude / 5000) nulls last) as n
    from staged group by floor(baro_altitude / 5000)
)
select 'speed_sample' as report, n as row_number, 'callsign' as column_name, callsign as text_value, cast(null as double) as number_value from numbered_speeds
union all select 'speed_sample', n, 'origin_country', origin_country, null from numbered_speeds
union all select 'speed_sample', n, 'velocity', null, velocity from numbered_speeds
union all select 'speed_sample', n, 'kmh', null, kmh from numbered_speeds
union all select 'top_countries', n, 'origin_country', origin_country, null from countries
union all select 'top_countries', n, 'total', null, total from countries
union all select 'alert_sample', n, 'callsign', callsign, null from alerts
union all select 'alert_sample', n, 'alert_level', alert_level, null from alerts
union all select 'altitude_density', n, 'piso', null, piso from density
union all select 'altitude_density', n, 'n_aviones', null, total from density
"""
