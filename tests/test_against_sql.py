"""Library jobs against the DuckDB statements that state their results, on the odd and smallest tables.

The odd tables hold nulls, repeated rows and repeated keys that the larger tables rarely show."""

import importlib

import pytest

import oracle

MODULES = ["features", "training", "monitoring", "preprocess", "reports", "cells", "backfill", "monthly", "crawl", "files", "evidence", "signals", "refresh"]
# Jobs that need more than the odd tables provide (e.g. both classes in the labelled file) run on sf0.001 only.
CASES = []
for mod_name in MODULES:
    mod = importlib.import_module(f"pillarlens.plans.{mod_name}")
    for attr in sorted(dir(mod)):
        fn = attr[:-4].lower()
        if attr.endswith("_SQL") and hasattr(mod, fn) and callable(getattr(mod, fn)):
            CASES.append((mod_name, fn, attr))
SLOW = {"score_drift", "monthly_replay", "backfill_cells"}


@pytest.mark.parametrize("mod_name,fn,attr", [c for c in CASES if c[1] not in SLOW], ids=lambda v: str(v))
def test_odd_tables(spark, odd_dir, mod_name, fn, attr):
    mod = importlib.import_module(f"pillarlens.plans.{mod_name}")
    oracle.assert_same(getattr(mod, fn)(spark, odd_dir), oracle.duck(odd_dir), getattr(mod, attr))


@pytest.mark.parametrize("mod_name,fn,attr", CASES, ids=lambda v: str(v))
def test_smallest_tables(spark, small_dir, mod_name, fn, attr):
    mod = importlib.import_module(f"pillarlens.plans.{mod_name}")
    oracle.assert_same(getattr(mod, fn)(spark, small_dir), oracle.duck(small_dir), getattr(mod, attr))
