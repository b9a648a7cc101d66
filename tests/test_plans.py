"""Physical plans: no cross products, no Python in the batch jobs, and the
generation and board filters reach the Parquet scans."""

import contextlib
import io
import inspect
import sys

import pytest

from tests.conftest import data_root
from tidemark.plans import jobs

STREAMS = {"stream_events", "stream_snapshots", "converge_paths", "stream_changes"}
BATCH_JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in STREAMS)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture
def written_plans(monkeypatch):
    """Plans of all that a job writes or stages: what it returns may be a mere scan of that."""
    plans = []

    def recorded(write):
        def run(df, *args, **kwargs):
            plans.append(plan_of(df))
            return write(df, *args, **kwargs)
        return run

    for module in [m for name, m in sys.modules.items() if name.startswith("tidemark.")]:
        for name in ("write_table", "stage"):
            if hasattr(module, name):
                monkeypatch.setattr(module, name, recorded(getattr(module, name)))
    return plans


def assert_no_cross_product_and_no_python(plans):
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                 "FlatMapGroupsInPandas", "MapInPandas"):
        assert not any(node in plan for plan in plans), f"a {node} is planned"


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cross_product_and_no_python(spark, written_plans, name):
    result = getattr(jobs, name)(spark, data_root("sf0.001"))
    assert_no_cross_product_and_no_python([*written_plans, plan_of(result)])


def test_a_cross_product_before_a_write_is_noticed(spark, written_plans, scratch):
    jobs.write_table(spark.range(3).crossJoin(spark.range(2).toDF("other")), f"{scratch}/pairs")
    with pytest.raises(AssertionError):
        assert_no_cross_product_and_no_python(written_plans)


def test_generation_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.tombstone_absent(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(snap_seq), EqualTo(snap_seq,1)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.board_status_counts(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<board_slug:string,status:string>" in plan


@pytest.mark.parametrize("name", ["snapshot_diff", "dedupe_snapshot_tasks", "reconcile_mirror"])
def test_snapshot_audits_read_no_bodies(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_root("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("body:" in line for line in schemas)
