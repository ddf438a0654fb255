"""Serving a table from a description of its columns."""

from __future__ import annotations

from netsift.plans import iiot_jobs
from netsift.plans.described import TableDescription, serve_described

ABOUT = TableDescription(
    target="kind", benign="ok", left_out=("at",), missing=("0",), addresses=("host",), ports=("port",), numbers=("ack",)
)
# Invented records; "rare" is missing in all benign rows and "one" never changes.
ROWS = [
    ("t1", "1.2.3.4", "80", "4294967296", "0", "x", "get", "ok"),
    ("t2", "1.2.3.4", "80", "4294967296", None, "x", "get", "ok"),
    ("t3", "fe::1", "0", None, "a", "x", "put", "bad"),
    ("t4", "1.2.3.4", "50000", "0", "b", "x", None, None),
    ("t5", "1.2.3.4", "443", "12a", "b", "x", "get", "bad"),
    ("t6", "host", "443", "1", "b", "x", "get", "bad"),
]
COLUMNS = "at string, host string, port string, ack string, rare string, one string, verb string, kind string"


def test_rows_are_served_by_their_columns_roles(spark):
    served = serve_described(spark.createDataFrame(ROWS, COLUMNS), ABOUT)
    assert served.dropped == {"rare": "missing in benign rows", "one": "constant"}
    assert (served.rows, served.excluded) == (6, 2)
    assert served.table.columns == [
        "label", "ack", "host_1", "host_2", "host_3", "host_4", "port_category_0", "port_category_1", "verb_category_0", "verb_category_1"
    ]
    assert sorted(tuple(r) for r in served.table.collect()) == [
        (0, 4294967296, 1, 2, 3, 4, 1, 0, 1, 0),
        (1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, 0, 1, 2, 3, 4, 0, 1, 0, 1),
    ]


def test_large_numbers_of_industrial_records_survive(spark, data_root):
    table = iiot_jobs.serve_iiot_features(spark, str(data_root / "sf0.01"))
    assert table.columns[:3] == ["label", "tcp_len", "tcp_ack"] and len(table.columns) == 22
    assert table.where("tcp_ack > 2147483647").count() > 0


def test_a_table_without_rows_serves_none(spark):
    served = serve_described(spark.createDataFrame([], COLUMNS), ABOUT)
    assert served.table.collect() == [] and (served.rows, served.excluded) == (0, 0)
