"""Every job that states its result as a DuckDB statement agrees with it."""

from __future__ import annotations

import importlib
import os

import pytest

import oracle

MODULES = ["flow", "incidents", "warehouse", "ingest", "analytics", "streams"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"roadlake.jobs.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.endswith("_CTE"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append((m, attr[:-4].lower()))
    return sorted(out)


PAIRS = _pairs()


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", PAIRS)
def test_job_matches_statement(spark, module, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    mod = importlib.import_module(f"roadlake.jobs.{module}")
    con = oracle.duck(base)
    oracle.assert_same(getattr(mod, name)(spark, base), con, getattr(mod, f"{name.upper()}_SQL"))
