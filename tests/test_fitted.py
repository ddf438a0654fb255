"""A stored transformation and detector applied to records they have not seen."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from netsift.plans import detect_jobs, stages, transform_jobs
from netsift.plans.fitted import Detector, FittedTransformation, fit_and_serve, fit_transformation


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def merged(spark, tables):
    return transform_jobs.merged(spark, tables)


@pytest.fixture(scope="module")
def detector(spark, tables, tmp_path_factory):
    return detect_jobs.stored_detector(spark, tables, str(tmp_path_factory.mktemp("detector")))


def test_a_loaded_transformation_serves_the_same_rows(spark, tables, merged, scratch_dir):
    fitted = fit_transformation(merged)
    fitted.save(spark, f"{scratch_dir}/fitted")
    loaded = FittedTransformation.load(spark, f"{scratch_dir}/fitted")
    assert loaded == fitted
    served = transform_jobs.serve_features(spark, tables)
    found = loaded.encode(merged).dropDuplicates()
    assert found.columns == served.columns
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, served.collect()))


def test_unknown_categories_get_zeros(merged, detector):
    row = detector.transformation.encode(merged.limit(1).withColumn("proto", F.lit("sctp"))).first().asDict()
    known = {k: v for k, v in row.items() if k.startswith("proto_")}
    assert known and not any(known.values())


def test_verdicts_depend_on_a_record_alone(merged, detector):
    place = ("uid", "ts")
    every = {tuple(r) for r in detector.judge(merged, place).collect()}
    few = [tuple(r) for r in detector.judge(merged.where("uid < 'CM'"), place).collect()]
    assert few and set(few) <= every


def test_new_logs_are_judged_per_capture(spark, tables):
    rows = {(r["capture_id"], r["metric"]): r for r in detect_jobs.detect_in_new_logs(spark, tables).collect()}
    captures = {c for c, _ in rows}
    assert captures and len(rows) == 5 * len(captures)
    for c in captures:
        assert rows[c, "1"]["support"] + rows[c, "-1"]["support"] == rows[c, "accuracy"]["support"]


def test_device_counts_add_up(spark, tables, merged, detector):
    rows = detect_jobs.rank_infected_devices(spark, tables).orderBy("rank").collect()
    judged = detector.judge(merged, ("idOrigH", "ts")).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [(r["flagged"], r["orig_h"]) for r in rows] == sorted(((r["flagged"], r["orig_h"]) for r in rows), key=lambda x: (-x[0], x[1]))
    for r in rows:
        own = [j for j in judged if j["idOrigH"] == r["orig_h"]]
        flagged = [j["ts"] for j in own if j["prediction"] == -1]
        assert (r["n"], r["flagged"], r["malicious"]) == (len(own), len(flagged), sum(j["label"] != 0 for j in own))
        assert r["first_flagged_ts"] == min((t for t in flagged if t is not None), default=None)
    assert sum(r["n"] for r in rows) == len(judged)


def test_training_sets_are_judged_on_the_same_rows(spark, tables):
    rows = detect_jobs.compare_training_sets(spark, tables).collect()
    support = {}
    for r in rows:
        support.setdefault((r["test_set"], r["metric"]), set()).add(r["support"])
    assert len(rows) == 20 and all(len(s) == 1 for s in support.values())
    assert support["test_1", "1"] == support["test_1", "-1"]


def test_records_are_served_from_the_features_they_are_learned_from(merged, capsys):
    typed = stages.type_connections(merged)
    fitted, served = fit_and_serve(typed)
    expected = fitted.encode_typed(typed).dropDuplicates()
    assert served.columns == expected.columns
    assert Counter(map(tuple, served.collect())) == Counter(map(tuple, expected.collect()))
    capsys.readouterr()
    served.explain()
    assert "RLIKE" not in capsys.readouterr().out.upper()  # no text is parsed again
