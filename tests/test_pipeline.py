"""Stored pipeline: stage tables, completion markers and resuming."""

from __future__ import annotations

from collections import Counter

import pytest

from netsift.plans import pipeline
from netsift.sources.files import write_parquet
from netsift.sources.tables import read_table


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_resume_gives_the_uninterrupted_result(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.001")
    landed, captures = read_table(spark, tables, "conn_raw"), read_table(spark, tables, "captures")
    full = pipeline.run_transformation(spark, landed, captures, scratch_dir + "/full")
    expected = multiset(full)
    root = scratch_dir + "/stopped"
    assert pipeline.run_transformation(spark, landed, captures, root, stop_after="clean") is None
    assert pipeline.last_complete_stage(spark, root) == "clean"
    # A features table that was only partly written: data without a marker.
    write_parquet(read_table(spark, tables, "captures"), root + "/features/99999999999999999999-partial")
    assert pipeline.last_complete_stage(spark, root) == "clean"
    resumed = pipeline.resume_transformation(spark, root)
    assert multiset(resumed) == expected
    assert pipeline.last_complete_stage(spark, root) == "serve"


def test_stage_tables_are_stored(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.001")
    landed, captures = read_table(spark, tables, "conn_raw"), read_table(spark, tables, "captures")
    pipeline.run_transformation(spark, landed, captures, scratch_dir)
    store = pipeline.StageStore(scratch_dir)
    merged = store.read(spark, "merge")
    assert merged.count() == landed.count()
    assert "label" in merged.columns and "tunnel_parents" not in merged.columns
    served = store.read(spark, "serve")
    assert all(t == "int" for _, t in served.dtypes)


def test_served_rows_do_not_depend_on_partitioning(spark, data_root):
    from netsift.plans import stages

    tables = str(data_root / "sf0.001")
    landed, captures = read_table(spark, tables, "conn_raw"), read_table(spark, tables, "captures")

    def served(frame):
        cleaned = stages.clean(stages.merge_landed(frame, captures))
        return multiset(stages.serve_features(stages.engineer_features(cleaned.table).table).table)

    assert served(landed.coalesce(1)) == served(landed.repartition(7, "uid"))


def test_resume_ignores_stages_of_earlier_input(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.001")
    landed, captures = read_table(spark, tables, "conn_raw"), read_table(spark, tables, "captures")
    half = landed.where("uid < 'Ch'")
    expected = multiset(pipeline.run_transformation(spark, half, captures, scratch_dir + "/half"))
    root = scratch_dir + "/twice"
    pipeline.run_transformation(spark, landed, captures, root)
    pipeline.run_transformation(spark, half, captures, root, stop_after="merge")
    assert pipeline.last_complete_stage(spark, root) == "merge"
    for stage in ("features", "serve"):
        assert pipeline.StageStore(root).latest(spark, stage) is None
    with pytest.raises(pipeline.StageError):
        pipeline.resume_transformation(spark, root, start="serve")
    assert multiset(pipeline.resume_transformation(spark, root)) == expected


def test_a_table_that_fails_its_check_is_not_complete(spark, scratch_dir):
    def reject(table):
        raise ValueError("not ready")

    store = pipeline.StageStore(scratch_dir)
    with pytest.raises(ValueError):
        store.write(spark, "merge", spark.range(3), check=reject)
    assert store.latest(spark, "merge") is None
