"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from netsift.functions.addresses import octet_columns
from netsift.functions.flags import first_flag
from netsift.functions.parse import strict_bigint, strict_double, strict_int
from netsift.functions.ports import bucket_port
from netsift.functions.states import collapse_conn_state
from netsift.functions.time import utc_date, utc_hour_start
from netsift.operators.columns import encode_label


def values(spark, items, type_name="string"):
    return spark.createDataFrame([(v,) for v in items], f"v {type_name}")


def test_port_classes_bounds_inclusive(spark):
    ports = [-1, 0, 1023, 1024, 49151, 49152, 65535, 65536, None]
    got = [r[0] for r in values(spark, ports, "int").select(bucket_port("v")).collect()]
    assert got == ["unk", "wk", "wk", "reg", "reg", "dyn", "dyn", "unk", "unk"]


def test_octets_mask_ipv6_and_missing_pieces(spark):
    addrs = ["192.168.1.5", "::ffff:1.2.3.4", "1.2", "999.1.1.1", None, "10.0.0.1.7", "a.b.c.d"]
    rows = values(spark, addrs).select(*octet_columns("v")).collect()
    assert [tuple(r) for r in rows] == [
        (192, 168, 1, 5),
        (0, 0, 0, 0),
        (1, 2, None, None),
        (999, 1, 1, 1),
        (None, None, None, None),
        (10, 0, 0, 1),
        (None, None, None, None),
    ]


def test_conn_state_groups(spark):
    states = "S0 SF S1 S2 S3 REJ RSTO RSTR RSTOS0 RSTRH SH SHR OTH".split() + [None]
    got = [r[0] for r in values(spark, states).select(collapse_conn_state("v")).collect()]
    assert got == "S0 S0 N N S3 REJ RST RST RST RST N N OTH".split() + [None]


def test_strict_parsing_keeps_row_and_nulls_bad_text(spark):
    texts = ["-", "3000000000", "1.0", "7", " 8080", "443.0", "-12", "+5", "", None]
    got = [r[0] for r in values(spark, texts).select(strict_int("v")).collect()]
    assert got == [None, None, None, 7, None, None, -12, None, None, None]
    dbl = [r[0] for r in values(spark, ["1.5", "-", "7", ".5", "abc", " 1.0", None]).select(strict_double("v")).collect()]
    assert dbl == [1.5, None, 7.0, 0.5, None, None, None]


def test_label_encoding_is_exact(spark):
    got = [r[0] for r in values(spark, ["Benign", "benign", "Malicious", None, "Benign "]).select(
        encode_label(F.col("v"), "Benign", 2)).collect()]
    assert got == [0, 2, 2, 2, 2]


def test_first_flag_follows_list_order_not_position(spark):
    got = [r[0] for r in values(spark, ["ShADadFf", "xyz", None, "^d"]).select(
        first_flag("v", ["s", "a", "d", "f", "S", "A", "D", "F"])).collect()]
    assert got == ["a", "xyz", None, "d"]


def test_a_line_end_is_not_part_of_a_number(spark):
    texts = ["8080\n", "8080\r", "8080"]
    assert [r[0] for r in values(spark, texts).select(strict_int("v")).collect()] == [None, None, 8080]
    assert [r[0] for r in values(spark, texts).select(strict_double("v")).collect()] == [None, None, 8080.0]
    rows = values(spark, ["1.2.3.4\n"]).select(*octet_columns("v")).collect()
    assert tuple(rows[0]) == (1, 2, 3, None)


def test_times_outside_the_calendar_have_no_day_or_hour(spark):
    rows = values(spark, [1.77e15, -1e18, 3600.0], "double").select(utc_date("v"), utc_hour_start("v")).collect()
    assert [tuple(map(str, r)) for r in rows] == [("None",) * 2] * 2 + [("1970-01-01", "1970-01-01 01:00:00")]


def test_only_digits_make_a_whole_number_and_no_pattern_is_matched(spark):
    texts = ["7", "-7", "007", "-", "--7", "7-", "+7", " 7", "7 ", "7\t", "1 2", "1.5", "1e5", "7L", "1\u06631", "4294967296", "", None]
    whole = [7, -7, 7] + [None] * 12 + [4294967296, None, None]
    read = values(spark, texts).select(strict_bigint("v"), strict_int("v"), octet_columns("v")[0])
    got = [tuple(r) for r in read.collect()]
    assert [r[0] for r in got] == whole
    assert [r[1] for r in got] == [None if n == 4294967296 else n for n in whole]
    octets = dict(zip(texts, (r[2] for r in got)))
    assert (octets["007"], octets["1.5"], octets["-7"], octets["7 "], octets["4294967296"]) == (7, 1, None, None, None)
    assert "RLIKE" not in read._jdf.queryExecution().optimizedPlan().toString()
