"""The detector in daily use: backtests, the whole process, and alerts from a stream."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from netsift import config as C
from netsift.plans.detect_jobs import backtest, whole_process
from netsift.sources.tables import read_table
from netsift.streaming import alerts
from netsift.streaming.sources import file_stream, run_to_end


def test_backtest_trains_on_earlier_benign_rows(spark):
    days = [date(2026, 2, k) for k in range(1, 6)]
    ordinary = [(k % 7, k % 5) for k in range(70)]
    # Invented days: malicious rows only, benign only twice, both, then malicious only.
    rows = [(days[0], 1, 900, 900)]
    rows += [(days[1], 0, a, b) for a, b in ordinary] * 2
    rows += [(days[2], 0, a + 1, b) for a, b in ordinary]
    rows += [(days[3], 0, 3, 3)] * 4 + [(days[3], 2, 900, 900)] * 6
    rows += [(days[4], 1, 900, 900)]
    judged = spark.createDataFrame(rows, "event_day date, label int, a int, b int")
    found = [tuple(r) for r in backtest(judged, ["a", "b"]).orderBy("event_day").collect()]
    assert [r[:5] for r in found] == [(days[2], 35, 70, 0, None), (days[3], 40, 4, 6, 1.0), (days[4], 40, 0, 1, 1.0)]
    assert found[1][5] in (0.0, 1.0)  # equal rows get equal verdicts
    assert found[2][5] is None


def test_whole_process_keeps_large_counts(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.001")
    landed = read_table(spark, tables, "conn_raw")
    busy = landed.where("orig_ip_bytes rlike '^[1-9]' and conn_state is not null and history is not null").agg(F.min("uid")).first()[0]
    large = F.when(F.col("uid") == busy, "3000000000").otherwise(F.col("orig_ip_bytes"))
    report = whole_process(landed.withColumn("orig_ip_bytes", large), read_table(spark, tables, "captures"), f"{scratch_dir}/run")
    support = {(r["family"], r["metric"]): r["support"] for r in report.collect()}
    classes = {n for (_, metric), n in support.items() if metric in ("1", "-1")}
    assert {family for family, _ in support} == {1, 2} and len(support) == 10
    assert len(classes) == 1 and {n for (_, m), n in support.items() if m == "accuracy"} == {2 * classes.pop()}
    served = spark.read.parquet(f"{scratch_dir}/run/stages/serve/*")
    assert served.agg(F.max("origIpBytes")).first()[0] == 3_000_000_000


class PortDetector:
    """Stands in for a fitted detector: flags port 23 and can't judge a missing port."""

    def judge(self, records, keep):
        known = records.where("id_resp_p is not null")
        return known.select(*keep, F.when(F.col("id_resp_p") == "23", -1).otherwise(1).alias("prediction"))


def test_alerts_do_not_depend_on_batches(spark, scratch_dir):
    columns = [*C.RAW_CONN_COLUMNS[:21], "arrived_at"]

    def record(uid: str, port: str | None, ts: str = "7300.5", arrived: int = 1, device: str = "d1") -> tuple:
        values = {"ts": ts, "uid": uid, "id_orig_h": device, "id_resp_p": port, "arrived_at": arrived}
        return tuple(values.get(c, "-") for c in columns)

    schema = ", ".join(f"{c} string" for c in columns[:-1]) + ", arrived_at long"
    # Invented traffic. u5 is delivered first with its later arrival; u1 comes again.
    first = [record(f"u{k}", "23") for k in range(1, 5)] + [record("u5", "80", arrived=9), record("u6", "80"), record("u7", None)]
    later = [record("u5", "23", arrived=2), record("u1", "80", arrived=5), record("u8", "23", ts="-")]
    later += [record(f"v{k}", "23", device="d2") for k in range(4)] + [record("u9", "80", ts="10800")]
    source = f"{scratch_dir}/in"

    def run(rows: list[tuple], name: str) -> dict:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{source}/{name}.parquet")
        stream = file_stream(spark, source, "live*.parquet", spark.createDataFrame([], schema).schema)
        run_to_end(alerts.judge_stream(stream, PortDetector(), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"))
        return {tuple(r[:2]): tuple(r[2:]) for r in alerts.device_alerts(spark, f"{scratch_dir}/out").collect()}

    two, three = datetime(1970, 1, 1, 2), datetime(1970, 1, 1, 3)
    assert run(first, "live-1") == {("d1", two): (6, 4, False)}
    expected = {("d1", two): (6, 5, True), ("d1", three): (1, 0, False), ("d2", two): (4, 4, False)}
    assert run(later, "live-2") == expected
    assert run(first + later, "live-3") == expected
    assert alerts.left_out(spark, f"{scratch_dir}/out") == 2
