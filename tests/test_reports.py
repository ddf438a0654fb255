"""Reports on columns and checks, and streamed scores, over small tables."""

from __future__ import annotations

from netsift import config as C
from netsift.plans import transform_jobs
from netsift.sources.tables import read_table
from netsift.streaming import jobs


def test_columns_have_the_roles_that_features_use(spark, data_root):
    found = {r["column_name"]: tuple(r)[2:] for r in transform_jobs.column_roles(spark, str(data_root / "sf0.001")).collect()}
    assert found["idOrigH"] == ("string", "categorical", False, True)
    assert found["idRespPort"] == ("int", "numeric", True, False)
    assert found["proto"] == ("string", "categorical", False, False)
    assert "ts" not in found and "uid" not in found


def test_feature_cardinality_is_checked_at_every_checkpoint(spark, data_root):
    rows = transform_jobs.validate_feature_cardinality(spark, str(data_root / "sf0.001")).collect()
    assert {r["checkpoint"] for r in rows} == {"after_ports", "after_state", "final"}
    assert all(r["over_limit"] == (r["n_distinct"] > 5) and r["passed"] == (r["over_limit"] == r["expected"]) for r in rows)
    final = {r["column_name"]: r["n_distinct"] for r in rows if r["checkpoint"] == "final"}
    assert final["history"] <= 5


def test_the_served_table_passes_its_checks(spark, data_root):
    rows = transform_jobs.validate_served_table(spark, str(data_root / "sf0.001")).collect()
    assert {r["check_name"] for r in rows} == {"types_in", "ready"} and all(r["passed"] for r in rows)
    assert all(r["data_type"] == "int" and r["n_missing"] == 0 for r in rows if r["check_name"] == "ready")


def test_streamed_records_are_scored(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = jobs.stream_score_connections(spark, tables).collect()
    known = {r["uid"] for r in read_table(spark, tables, "conn_raw").select("uid").collect()}
    assert rows and {r["uid"] for r in rows} <= known
    assert all(r["truth"] in (1, -1) and r["prediction"] in (1, -1) and 0 <= r["score"] <= 1 for r in rows)


def test_served_rows_and_duplicates_are_counted_in_one_pass(spark, scratch_dir, capsys):
    def record(uid, host, label, capture=1):  # made up for this test
        known = {"ts": "1769990400.5", "uid": uid, "id_orig_h": host, "id_orig_p": "4000", "id_resp_h": "10.0.0.1", "id_resp_p": "80",
                 "proto": "tcp", "orig_pkts": "3", "conn_state": "SF", "history": "S", "label": label}
        return [known.get(c, "-") for c in C.RAW_CONN_COLUMNS] + [capture]

    rows = [record("C1", "10.0.0.2", "Benign"), record("C2", "10.0.0.2", "Benign"), record("C3", "10.0.0.3", "Benign"),
            record("C4", "10.0.0.2", "Malicious"), record("C5", "10.0.0.2", "Malicious"), record("C6", "10.0.0.2", "Malicious"),
            record("C7", None, "Malicious"), record("C8", "10.0.0.2", "Malicious", capture=2)]
    schema = ", ".join(f"{c} string" for c in C.RAW_CONN_COLUMNS) + ", capture_id bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/conn_raw.parquet")
    captures = spark.createDataFrame([(1, 1, "Benign"), (2, 2, "Benign")], "capture_id bigint, class_code int, benign_value string")
    captures.write.parquet(f"{scratch_dir}/captures.parquet")
    balance = transform_jobs.served_class_balance(spark, scratch_dir)
    capsys.readouterr()
    balance.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert {tuple(r) for r in balance.collect()} == {(0, 2, 3, 1), (1, 1, 3, 2), (2, 1, 1, 0)}
