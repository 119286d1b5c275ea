"""Randomised agreement with plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlake.functions import flow as ff
from roadlake.functions import geo
from roadlake.functions.timeparts import time_key, utc_date

UTC = dt.timezone.utc


def _f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 400), st.integers(-5, 400)), min_size=1, max_size=200))
def test_ratio_levels_and_drops(spark, pairs):
    df = spark.createDataFrame(pairs, "current_speed_kmh int, free_flow_speed_kmh int")
    ratio = ff.congestion_ratio()
    out = df.select(ratio.alias("r"), ff.congestion_level(ff.filled_ratio(ratio), F.lit(False)).alias("lvl"),
                    ff.speed_drop().alias("drop")).collect()
    for (c, f), row in zip(pairs, out):
        expect = None if f == 0 else _f32(round(c / f, 3))
        assert row.r == expect
        r = 1.0 if expect is None else float(expect)
        lvl = "free_flow" if r >= 0.95 else "light" if r >= 0.75 else "moderate" if r >= 0.5 else "heavy"
        assert row.lvl == lvl
        if f > 0:
            exact = (f - c) / f * 100
            assert abs(row.drop - exact) <= 0.005 + 1e-9 and abs(round(row.drop * 100) - row.drop * 100) < 1e-6
        else:
            assert row.drop is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-10**11, 4 * 10**12), min_size=1, max_size=200))
def test_calendar_parts_of_instants(spark, millis):
    df = spark.createDataFrame([(m,) for m in millis], "ingested_at bigint")
    et = ff.event_time()
    out = df.select(et.alias("t"), utc_date(et).alias("d"), time_key(et).alias("k")).collect()
    for m, row in zip(millis, out):
        t = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=m // 1000)
        assert row.d == t.date()
        assert row.k == t.hour * 4 + t.minute // 15


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(-80, 80), st.floats(-179, 179), st.floats(-80, 80), st.floats(-179, 179)),
                min_size=1, max_size=100))
def test_haversine(spark, quads):
    df = spark.createDataFrame(quads, "a double, b double, c double, d double")
    out = df.select(geo.haversine_km("a", "b", "c", "d").alias("km")).collect()
    for (la1, lo1, la2, lo2), row in zip(quads, out):
        p1, p2 = math.radians(la1), math.radians(la2)
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
        assert math.isclose(row.km, 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h))), rel_tol=1e-9, abs_tol=1e-6)
