"""Plan properties: no Python in the stages, pushdown, fixed job counts."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from netsift.operators import validate
from netsift.plans import stages, transform_jobs
from netsift.session import METHOD_LIMIT_CONF

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stages_run_without_python(spark, data_root):
    from netsift.sources.tables import read_table

    tables = str(data_root / "sf0.001")
    merged = stages.merge_landed(read_table(spark, tables, "conn_raw"), read_table(spark, tables, "captures"))
    cleaned = stages.clean(merged).table
    feats = stages.engineer_features(cleaned).table
    served = stages.serve_features(feats).table
    for df in (merged, cleaned, feats, served):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_filters_and_columns_reach_the_scan(spark, data_root):
    tables = str(data_root / "sf0.001")
    df = transform_jobs.landed_connections(spark, tables).where(F.col("proto") == "udp").select("uid")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(proto), EqualTo(proto,udp)]" in text
    assert "ReadSchema: struct<uid:string,proto:string>" in text


def _jobs(spark, fn) -> int:
    sc = spark.sparkContext
    group = f"count-{uuid.uuid4().hex}"
    sc.setJobGroup(group, group)
    fn()
    sc.setJobGroup("idle", "idle")
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_wide_steps_run_compiled(spark):
    """HotSpot compiles no method above 8,000 bytes; a limit set by the user stays."""
    raw = spark.createDataFrame([("1",)], "a string")
    before = spark.conf.get(METHOD_LIMIT_CONF)
    try:
        for given, expected in (("65535", "8000"), ("20000", "20000")):
            spark.conf.set(METHOD_LIMIT_CONF, given)
            stages.type_connections(raw, [("a", "int")])
            assert spark.conf.get(METHOD_LIMIT_CONF) == expected
    finally:
        spark.conf.set(METHOD_LIMIT_CONF, before)


def test_the_served_table_is_checked_without_reading_it_again(spark, data_root, monkeypatch):
    checked, passes = [], []
    check, count = stages.check_model_ready, validate.model_ready_metrics
    monkeypatch.setattr(stages, "check_model_ready", lambda *given: checked.extend(check(*given)) or check(*given))
    monkeypatch.setattr(validate, "model_ready_metrics", lambda df: passes.append(df) or count(df))
    served = transform_jobs.serve_features(spark, str(data_root / "sf0.001"))
    assert [row[:3] for row in checked] == [(c, "int", 0) for c in served.columns] and not passes
    with pytest.raises(validate.ValidationError):
        stages.readiness_check(served, missing={c: int(c == "label") for c in served.columns})
