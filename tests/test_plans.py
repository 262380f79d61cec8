"""Physical plans: native expressions only, pruned scans, one scan per raw table."""

from __future__ import annotations

import os

import pytest
from cellcycles.plans.pipeline import Pipeline
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_sample_scan_per_bronze_frame(spark):
    pipe = Pipeline(spark, os.path.join(data_dir(), "sf0.01"))
    plan = plan_of(pipe.bronze_profile("charge"))
    assert plan.count("profile_samples.parquet") == 1
