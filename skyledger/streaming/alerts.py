"""A continuous alert feed for airborne rows of newly landed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.alerts import NORMAL_LABEL, airborne, alert_level
from skyledger.operators.staging import with_speed_kmh


def alert_feed(curated: DataFrame) -> DataFrame:
    """The feed's rows: every airborne curated row whose label is not Normal."""
    rows = with_speed_kmh(airborne(curated)).withColumn("alert_level", alert_level())
    return rows.filter(F.col("alert_level") != F.lit(NORMAL_LABEL)).select(*schemas.ALERT_FEED.fieldNames())
