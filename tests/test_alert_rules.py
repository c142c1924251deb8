"""Alert labels on generated readings, against the rules written out in plain Python."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from skyledger.operators.alerts import alert_level


def text(x: float, digits: int) -> str:
    """Round half away from zero on the decimal form, print with one decimal."""
    q = Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return f"{float(q):.1f}"


def expected(v, a):
    def gt(x, y):
        return x is not None and not math.isnan(x) and x > y

    def lt(x, y):
        return x is not None and not math.isnan(x) and x < y

    if gt(v, 1500):
        return f"Posible Error de sensor {text(v, 1)} km/h"
    if gt(v, 1200):
        return f"Velocidad inusual {text(v, 1)} km/h"
    if gt(a, 13000):
        return f"Altitud técnica extrema {text(a, 0)} m"
    if lt(a, 500) and gt(v, 450):
        return f"Descenso a alta velocidad {text(a, 0)} m - {text(v, 1)} km/h"
    return "Normal"


speeds = st.one_of(
    st.none(),
    st.sampled_from([450.0, 450.05, 1200.0, 1200.05, 1500.0, 1500.04, 1500.05, 540.0, 0.0]),
    st.floats(min_value=0, max_value=5000, allow_nan=False).map(lambda x: round(x, 3)),
)
altitudes = st.one_of(
    st.none(),
    st.sampled_from([500.0, 499.5, 13000.0, 13000.5, 0.0, 22000.0]),
    st.floats(min_value=0, max_value=22000, allow_nan=False).map(lambda x: round(x, 2)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(speeds, altitudes), min_size=1, max_size=40))
def test_labels_follow_the_rules(spark, readings):
    schema = T.StructType([T.StructField("velocity_kmh", T.DoubleType()), T.StructField("baro_altitude", T.DoubleType())])
    df = spark.createDataFrame(readings, schema)
    got = [r[0] for r in df.select(alert_level()).collect()]
    assert got == [expected(v, a) for v, a in readings]
