"""Physical plans: pruned scans, pushed filters, broadcast dimensions, no Python evaluation."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from roadlake.jobs import analytics, flow, incidents, ingest, warehouse


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [flow.enrich_flow, flow.flow_window_rollup, incidents.enrich_incidents,
                                 warehouse.fact_incidents, ingest.normalize_flow, ingest.decode_flow_records,
                                 analytics.nearest_location, analytics.travel_time_reliability])
def test_no_python_evaluation(spark, small, job):
    p = plan_of(job(spark, small))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_scan_reads_only_needed_columns(spark, small):
    p = plan_of(flow.congestion_ratio(spark, small))
    (schema,) = [line for line in p.splitlines() if "ReadSchema" in line]
    assert "broker_ts" not in schema and "segment_lat" not in schema
    assert "current_speed_kmh" in schema and "free_flow_speed_kmh" in schema


def test_arrival_filter_reaches_the_scan(spark, small):
    from roadlake.operators.enrich import enrich_flow
    from roadlake.sources.tables import read_table
    cut = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)
    df = enrich_flow(read_table(spark, small, "flow_readings").filter(F.col("broker_ts") < F.lit(cut)),
                     read_table(spark, small, "sites"))
    p = plan_of(df)
    assert "PushedFilters: [IsNotNull(broker_ts), LessThan(broker_ts," in p


def test_calendar_and_slot_dimensions_are_broadcast(spark, small):
    p = plan_of(warehouse.fact_incidents(spark, small))
    assert p.count("BroadcastHashJoin") + p.count("BroadcastExchange") >= 2


def test_rollup_aggregates_partially_before_the_shuffle(spark, small):
    p = plan_of(flow.flow_window_rollup(spark, small))
    assert "partial_avg" in p and "hashpartitioning(" in p
